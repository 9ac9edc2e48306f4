SELECT project_id, month,
       sum(if(credit_type IS NULL, cost, 0))::DECIMAL(25, 2) AS gross_cost,
       sum(if(credit_type IS NULL, 0, cost))::DECIMAL(25, 2) AS credit_cost,
       sum(cost)::DECIMAL(25, 2) AS net_cost,
       CASE WHEN gross_cost > 0 THEN -credit_cost / gross_cost END AS coverage,
       first(credit_type ORDER BY cost, credit_type) FILTER (credit_type IS NOT NULL)
           AS main_credit_type
FROM (
    SELECT project_id, month, credit_type, sum(cost) AS cost FROM ${facts_with_month} GROUP BY ALL
)
GROUP BY project_id, month
