-- The three dimensions after a merge of the staged batch. Stored rows have no source_file.
WITH offers AS (
    SELECT 'project' AS dimension, project_id AS entity_id, project_name AS entity_name,
           project_hierarchy AS hierarchy, NULL::TEXT AS source_file
    FROM projects
    UNION ALL SELECT 'service', service_id, service_name, NULL, NULL FROM services
    UNION ALL SELECT 'sku', sku_id, sku_name, NULL, NULL FROM skus
    UNION ALL
    SELECT 'project', project_id, project_name, project_hierarchy, file_name
    FROM staged_projects WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'service', service_id, service_name, NULL, file_name
    FROM staged_services WHERE COLUMNS(*) IS NOT NULL
    UNION ALL
    SELECT 'sku', sku_id, sku_name, NULL, file_name
    FROM staged_skus WHERE COLUMNS(*) IS NOT NULL
)
SELECT DISTINCT ON (dimension, entity_id) *
FROM offers
ORDER BY source_file NULLS FIRST, entity_name, hierarchy
