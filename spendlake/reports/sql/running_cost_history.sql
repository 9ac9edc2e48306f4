SELECT cost_id, invoice_date, cost, (sum(cost) OVER series)::DECIMAL(25, 2) AS running_cost
FROM cost_facts
WINDOW series AS (
    PARTITION BY project_id, service_id, sku_id, credit_type, cost_type ORDER BY invoice_date
)
