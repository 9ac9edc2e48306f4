WITH RECURSIVE names AS (
    SELECT sku_id, sku_name FROM skus
    UNION
    SELECT sku_id, sku_name FROM staged_skus WHERE sku_id IS NOT NULL
), links AS (
    SELECT a.sku_id AS reached, b.sku_id AS namesake FROM names a JOIN names b USING (sku_name)
), reach(sku_id, reached) AS (
    SELECT sku_id, sku_id FROM names
    UNION
    SELECT sku_id, namesake FROM reach JOIN links USING (reached)
), costs AS (
    SELECT sku_id AS reached, sum(cost) AS cost FROM cost_facts GROUP BY ALL
)
SELECT sku_id, min(reached) AS lineage_id, count(*) AS lineage_size,
       coalesce(sum(cost), 0)::DECIMAL(25, 2) AS lineage_cost
FROM reach LEFT JOIN costs USING (reached)
GROUP BY ALL
