WITH candidates AS (
    FROM staged_costs ANTI JOIN ${staged_constraint_violations} USING (file_name, line_no)
), added AS (
    FROM ${merged_dimensions} WHERE source_file IS NOT NULL
), counts(table_name, rows_before, staged_rows, sound_rows, inserted_rows) AS (
    SELECT 'projects', (SELECT count(*) FROM projects), (SELECT count(*) FROM staged_projects),
           (SELECT count(*) FROM staged_projects WHERE COLUMNS(*) IS NOT NULL),
           (SELECT count(*) FROM added WHERE dimension = 'project')
    UNION ALL
    SELECT 'services', (SELECT count(*) FROM services), (SELECT count(*) FROM staged_services),
           (SELECT count(*) FROM staged_services WHERE COLUMNS(*) IS NOT NULL),
           (SELECT count(*) FROM added WHERE dimension = 'service')
    UNION ALL
    SELECT 'skus', (SELECT count(*) FROM skus), (SELECT count(*) FROM staged_skus),
           (SELECT count(*) FROM staged_skus WHERE COLUMNS(*) IS NOT NULL),
           (SELECT count(*) FROM added WHERE dimension = 'sku')
    UNION ALL
    SELECT 'cost_facts', (SELECT count(*) FROM cost_facts), (SELECT count(*) FROM staged_costs),
           (SELECT count(*) FROM candidates), (SELECT count(*) FROM ${insertable_charges})
)
SELECT table_name, rows_before, staged_rows - sound_rows AS rejected_rows,
       sound_rows - inserted_rows AS skipped_rows, inserted_rows,
       rows_before + inserted_rows AS rows_after
FROM counts
