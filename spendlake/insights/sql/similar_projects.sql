WITH used AS (
    SELECT project_id, sku_id, count(*) OVER (PARTITION BY project_id) AS sku_count
    FROM cost_facts
    WHERE project_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY project_id, sku_id
    QUALIFY sku_count >= 8
)
SELECT a.project_id AS project_a, b.project_id AS project_b, count(*) AS shared_skus,
       shared_skus / (a.sku_count + b.sku_count - shared_skus) AS similarity
FROM used a JOIN used b ON a.sku_id = b.sku_id AND a.project_id < b.project_id
GROUP BY a.project_id, b.project_id, a.sku_count, b.sku_count
HAVING 5 * shared_skus >= 4 * (a.sku_count + b.sku_count - shared_skus)
