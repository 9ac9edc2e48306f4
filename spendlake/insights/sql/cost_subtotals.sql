SELECT grouping(project_id, service_id, month)::INT AS subtotal_level,
       project_id, service_id, month,
       count(*) AS row_count, sum(cost)::DECIMAL(25, 2) AS total_cost
FROM ${facts_with_month}
GROUP BY CUBE (project_id, service_id, month)
HAVING row_count > 0
