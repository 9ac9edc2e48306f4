WITH invoices AS (
    SELECT project_id, service_id, invoice_date, sum(cost)::DECIMAL(25, 2) AS cost
    FROM cost_facts
    GROUP BY ALL
), compared AS (
    SELECT *,
           lag(invoice_date) OVER series AS previous_invoice_date,
           lag(cost) OVER series AS previous_cost
    FROM invoices
    WINDOW series AS (PARTITION BY project_id, service_id ORDER BY invoice_date)
)
SELECT *, ${percent_change} AS percent_change FROM compared
