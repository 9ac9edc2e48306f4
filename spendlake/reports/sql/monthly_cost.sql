SELECT month, sum(cost)::DECIMAL(25, 2) AS monthly_cost
FROM ${facts_with_month}
GROUP BY ALL
ORDER BY ALL
