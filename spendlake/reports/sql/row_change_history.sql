WITH compared AS (
    SELECT cost_id, cost,
           lag(cost_id) OVER series AS previous_cost_id, lag(cost) OVER series AS previous_cost
    FROM cost_facts
    WINDOW series AS (
        PARTITION BY project_id, service_id, sku_id ORDER BY invoice_date, usage_start_date, cost_id
    )
)
SELECT *, ${percent_change} AS percent_change FROM compared
