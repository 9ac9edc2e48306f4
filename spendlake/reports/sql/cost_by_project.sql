SELECT sum(cost)::DECIMAL(25, 2) AS total_cost, project_name
FROM cost_facts JOIN projects USING (project_id)
GROUP BY ALL
HAVING total_cost > 10
ORDER BY total_cost
