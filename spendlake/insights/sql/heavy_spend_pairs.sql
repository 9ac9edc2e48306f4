SELECT project_id, sku_id, sum(cost)::DECIMAL(25, 2) AS estimated_cost,
       (sum(estimated_cost) OVER ())::DECIMAL(25, 2) AS overall_cost
FROM cost_facts
WHERE cost > 0 AND project_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY project_id, sku_id
QUALIFY estimated_cost * 500 >= overall_cost
