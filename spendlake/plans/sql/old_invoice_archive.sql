WITH uses AS (
    SELECT unnest(['project', 'service', 'sku']) AS dimension,
           unnest([project_id, service_id, sku_id]) AS entity_id,
           invoice_date < DATE '2023-04-01' AS is_old, cost
    FROM cost_facts
    UNION ALL SELECT 'project', project_id, NULL, NULL FROM projects
    UNION ALL SELECT 'service', service_id, NULL, NULL FROM services
    UNION ALL SELECT 'sku', sku_id, NULL, NULL FROM skus
)
SELECT dimension, entity_id,
       CASE WHEN count(*) = count(is_old) THEN 'none' WHEN bool_and(is_old) THEN 'archive'
            WHEN bool_or(is_old) THEN 'both' ELSE 'live' END AS location,
       count(*) FILTER (NOT is_old) AS live_rows, count(*) FILTER (is_old) AS archived_rows,
       coalesce(sum(cost) FILTER (NOT is_old), 0)::DECIMAL(25, 2) AS live_cost,
       coalesce(sum(cost) FILTER (is_old), 0)::DECIMAL(25, 2) AS archived_cost
FROM uses
GROUP BY dimension, entity_id
