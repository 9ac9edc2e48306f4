SELECT sku_name, month,
       sum(usage_amount)::DECIMAL(25, 2) AS total_usage, sum(cost)::DECIMAL(25, 2) AS total_cost
FROM ${facts_with_month} JOIN skus USING (sku_id)
GROUP BY ALL
ORDER BY ALL NULLS LAST
