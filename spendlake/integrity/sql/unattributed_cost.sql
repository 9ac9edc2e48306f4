WITH marked AS (
    SELECT month, cost, p.project_id IS NULL AS no_project, s.service_id IS NULL AS no_service,
           k.sku_id IS NULL AS no_sku, no_project OR no_service OR no_sku AS unattributed
    FROM ${facts_with_month}
    LEFT JOIN projects p USING (project_id)
    LEFT JOIN services s USING (service_id)
    LEFT JOIN skus k USING (sku_id)
)
SELECT month, sum(cost)::DECIMAL(25, 2) AS total_cost,
       sum(if(no_project, cost, 0))::DECIMAL(25, 2) AS no_project_cost,
       sum(if(no_service, cost, 0))::DECIMAL(25, 2) AS no_service_cost,
       sum(if(no_sku, cost, 0))::DECIMAL(25, 2) AS no_sku_cost,
       sum(if(unattributed, 0, cost))::DECIMAL(25, 2) AS attributed_cost,
       count(*) FILTER (unattributed) AS unattributed_rows
FROM marked
GROUP BY ALL
