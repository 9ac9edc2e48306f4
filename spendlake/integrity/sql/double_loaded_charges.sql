SELECT cost_id, min(cost_id) OVER twins AS kept_cost_id, count(*) OVER twins AS copies,
       project_id, invoice_date, cost
FROM cost_facts
WINDOW twins AS (
    PARTITION BY credit_type, cost_type, usage_start_date, usage_end_date, usage_amount, usage_unit,
        project_id, service_id, sku_id, unrounded_cost, cost, invoice_date
)
QUALIFY cost_id <> kept_cost_id
