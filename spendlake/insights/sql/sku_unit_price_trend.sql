SELECT sku_id, usage_unit, month,
       sum(usage_amount)::DECIMAL(25, 2) AS total_usage, sum(cost)::DECIMAL(25, 2) AS total_cost,
       total_cost / total_usage AS unit_price,
       lag(unit_price) OVER (PARTITION BY sku_id, usage_unit ORDER BY month) AS previous_unit_price,
       unit_price / nullif(previous_unit_price, 0) AS price_ratio
FROM ${metered_facts}
GROUP BY sku_id, usage_unit, month
