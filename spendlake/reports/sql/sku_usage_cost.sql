SELECT sku_name,
       sum(usage_amount)::DECIMAL(25, 2) AS total_usage, sum(cost)::DECIMAL(25, 2) AS total_cost
FROM cost_facts JOIN skus USING (sku_id)
GROUP BY ALL
ORDER BY total_cost DESC
