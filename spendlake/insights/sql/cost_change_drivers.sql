WITH sums AS (
    SELECT sku_id, usage_unit,
           sum(if(month < '2024-01-01', usage_amount, 0))::DECIMAL(25, 2) AS old_usage,
           sum(if(month = '2024-01-01', usage_amount, 0))::DECIMAL(25, 2) AS new_usage,
           sum(if(month < '2024-01-01', cost, 0))::DECIMAL(25, 2) AS old_cost,
           sum(if(month = '2024-01-01', cost, 0))::DECIMAL(25, 2) AS new_cost,
           ((new_usage - old_usage) * 100)::HUGEINT * (old_cost * 100)::HUGEINT AS n,
           (old_usage * 100)::HUGEINT AS d
    FROM ${metered_facts}
    WHERE month IN ('2023-12-01', '2024-01-01')
    GROUP BY sku_id, usage_unit
)
SELECT * EXCLUDE (n, d),
       CASE WHEN old_usage > 0 AND new_usage > 0
           THEN (sign(n) * ((2 * abs(n) + d) // (2 * d)))::DECIMAL(35, 0) * 0.01
           ELSE new_cost - old_cost END::DECIMAL(38, 2) AS volume_effect,
       (new_cost - old_cost - volume_effect)::DECIMAL(38, 2) AS price_effect
FROM sums
