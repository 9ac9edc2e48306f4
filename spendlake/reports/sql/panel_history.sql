WITH named AS (
    SELECT 'service' AS panel, service_id AS entity_id, service_name AS entity_name,
           invoice_date, cost
    FROM cost_facts JOIN services USING (service_id)
    UNION ALL
    SELECT 'project', project_id, project_name, invoice_date, cost
    FROM cost_facts JOIN projects USING (project_id)
), invoices AS (
    SELECT * REPLACE (sum(cost) AS cost) FROM named GROUP BY ALL
), compared AS (
    SELECT *, lag(cost) OVER (PARTITION BY panel, entity_id ORDER BY invoice_date) AS previous_cost
    FROM invoices
    WHERE cost > 10
)
SELECT panel, invoice_date, (row_number() OVER ranking)::INT AS position,
       entity_id, entity_name, percent_change
FROM (SELECT *, ${percent_change} AS percent_change FROM compared)
WHERE percent_change > 0
WINDOW ranking AS (PARTITION BY panel, invoice_date ORDER BY percent_change DESC, entity_id)
QUALIFY position <= 10
