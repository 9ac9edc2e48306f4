-- Tries each month's cost as the commitment, and keeps the lowest of those that save most.
WITH months AS (
    SELECT project_id, service_id, month, sum(cost)::DECIMAL(25, 2) AS cost
    FROM ${facts_with_month}
    WHERE credit_type IS NULL AND year(invoice_date) = 2023
    GROUP BY ALL
    HAVING sum(cost) > 0
), trials AS (
    SELECT project_id, service_id, commitment, sum(cost) AS on_demand_cost,
           sum(least(cost, commitment)) AS covered, covered - 12 * 0.7 * commitment AS saved
    FROM (SELECT DISTINCT project_id, service_id, cost AS commitment FROM months)
    JOIN months USING (project_id, service_id)
    GROUP BY project_id, service_id, commitment
)
SELECT DISTINCT ON (project_id, service_id)
       project_id, service_id, commitment, on_demand_cost::DECIMAL(25, 2) AS on_demand_cost,
       saved::DECIMAL(25, 2) AS saved_cost,
       covered::DOUBLE / (12 * commitment)::DOUBLE AS utilization
FROM trials
WHERE saved > 0
ORDER BY saved DESC, commitment
