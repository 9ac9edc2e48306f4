SELECT credit_type, sum(cost)::DECIMAL(25, 2) AS saved_cost
FROM cost_facts
WHERE credit_type IS NOT NULL
GROUP BY ALL
ORDER BY saved_cost DESC
