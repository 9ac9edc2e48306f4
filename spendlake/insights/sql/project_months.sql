SELECT project_id, month, sum(cost)::DECIMAL(25, 2) AS cost
FROM ${facts_with_month}
WHERE project_id IS NOT NULL
GROUP BY ALL
