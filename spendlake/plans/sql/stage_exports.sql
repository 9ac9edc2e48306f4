WITH lines AS (
    FROM ${data_lines} WHERE status = 'ok'
), naming AS (
    FROM lines WHERE line_class IN ('charge', 'no_project')
)
SELECT 'staged_costs' AS table_name, count(*) AS row_count
FROM lines WHERE line_class IN ('charge', 'malformed')
UNION ALL
SELECT 'staged_projects', count(DISTINCT [file_name, project_id, project_name, project_hierarchy])
FROM naming WHERE project_id IS NOT NULL
UNION ALL
SELECT 'staged_services', count(DISTINCT [file_name, service_id, service_name])
FROM naming WHERE service_id IS NOT NULL
UNION ALL
SELECT 'staged_skus', count(DISTINCT [file_name, sku_id, sku_name])
FROM naming WHERE sku_id IS NOT NULL
UNION ALL
SELECT 'staged_rejects',
       (SELECT coalesce(sum(line_count), 0)::BIGINT FROM ${export_file_manifest} WHERE status <> 'ok')
           + (SELECT count(*) FROM ${export_rejected_lines} WHERE reason <> 'bad_file_date')
