SELECT service_name, month, sum(cost)::DECIMAL(25, 2) AS total_cost
FROM ${facts_with_month} JOIN services USING (service_id)
WHERE project_id = 'core-platform-prod'
GROUP BY ALL
ORDER BY ALL
