WITH required AS (
    FROM (
        SELECT file_name, line_no,
               COLUMNS('^(usage_start_date|usage_end_date|unrounded_cost|cost|invoice_date)$')
                   IS NULL
        FROM staged_costs
    ) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no))))
), ids AS (
    FROM staged_costs UNPIVOT (id FOR column_name IN (project_id, service_id, sku_id))
)
SELECT file_name, line_no, column_name, 'not_null' AS violation, NULL::TEXT AS bad_value
FROM required
WHERE is_missing
UNION ALL
SELECT file_name, line_no, column_name, 'foreign_key', id
FROM ids LEFT JOIN ${merged_dimensions} ON column_name = dimension || '_id' AND id = entity_id
WHERE entity_id IS NULL OR source_file > file_name
