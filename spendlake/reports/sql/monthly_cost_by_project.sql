SELECT project_name, month, sum(cost)::DECIMAL(25, 2) AS total_cost
FROM ${facts_with_month} JOIN projects USING (project_id)
GROUP BY ALL
ORDER BY ALL
