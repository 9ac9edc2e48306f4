SELECT project_id, service_id, sku_id, date_trunc('month', usage_start_date)::DATE AS usage_month,
       sum(if(credit_type IS NULL, cost, 0))::DECIMAL(25, 2) AS gross_cost,
       sum(if(credit_type IS NULL, 0, cost))::DECIMAL(25, 2) AS credit_cost,
       (-credit_cost - greatest(gross_cost, 0))::DECIMAL(25, 2) AS excess_credit
FROM cost_facts
GROUP BY project_id, service_id, sku_id, usage_month
HAVING excess_credit > 0
