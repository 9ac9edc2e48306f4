SELECT project_id, service_id, sku_id,
       CASE WHEN max(month) = '2023-12-01' THEN 'stopped'
            WHEN min(month) < '2023-12-01' THEN 'resumed'
            ELSE 'started' END AS status,
       (sum(cost) FILTER (month >= '2023-12-01'))::DECIMAL(25, 2) AS cost,
       max(month) FILTER (month < '2024-01-01') AS last_billed_month
FROM ${facts_with_month}
WHERE month <= '2024-01-01'
GROUP BY project_id, service_id, sku_id
HAVING count(DISTINCT month) FILTER (month >= '2023-12-01') = 1
