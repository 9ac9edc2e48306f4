WITH totals AS (
    SELECT project_id, project_name, service_id, service_name,
           sum(cost)::DECIMAL(25, 2) AS total_cost
    FROM cost_facts JOIN projects USING (project_id) JOIN services USING (service_id)
    GROUP BY ALL
)
SELECT project_id,
       (row_number() OVER (project ORDER BY total_cost DESC, service_id))::INT AS position,
       project_name, service_id, service_name, total_cost,
       CASE WHEN sum(total_cost) OVER project > 0
           THEN total_cost / sum(total_cost) OVER project END AS cost_share
FROM totals
WINDOW project AS (PARTITION BY project_id)
QUALIFY position <= 3
