WITH invoices AS (
    SELECT project_id, invoice_date, sum(cost)::DECIMAL(25, 2) AS cost FROM cost_facts GROUP BY ALL
), compared AS (
    SELECT this.*, earlier.cost AS previous_cost
    FROM invoices this ASOF JOIN invoices earlier
        ON this.project_id = earlier.project_id AND this.invoice_date > earlier.invoice_date
    WHERE this.invoice_date = DATE '2024-01-31'
)
SELECT cost, project_name, invoice_date, previous_cost AS previous_month_running_costs,
       percent_change
FROM (SELECT *, ${percent_change} AS percent_change FROM compared) JOIN projects USING (project_id)
WHERE percent_change > 0
ORDER BY percent_change DESC, project_id
LIMIT 10
