-- Every complete naming of a project, service or SKU on a line that passes the filters.
WITH lines AS (
    SELECT * FROM ${data_lines} WHERE status = 'ok' AND line_class IN ('charge', 'no_project')
), offers AS (
    SELECT file_name, 'project' AS dimension, project_id AS entity_id,
           project_name AS entity_name, project_hierarchy AS hierarchy
    FROM lines
    WHERE project_hierarchy IS NOT NULL
    UNION ALL
    SELECT file_name, 'service', service_id, service_name, NULL FROM lines
    UNION ALL
    SELECT file_name, 'sku', sku_id, sku_name, NULL FROM lines
)
SELECT * FROM offers WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL
