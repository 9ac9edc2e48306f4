WITH numbered AS (
    SELECT file_name, project_id, invoice_date, cost,
           row(credit_type, cost_type, usage_start_date, usage_end_date, project_id, service_id,
               sku_id, usage_amount, cost, invoice_date) AS charge,
           row_number() OVER (PARTITION BY file_name, charge) AS copy
    FROM (FROM ${sound_charges} UNION ALL BY NAME FROM cost_facts)
), exported AS (
    SELECT l.file_name, l.project_id, l.invoice_date, count(*) AS lines, count(f.copy) AS pairs,
           sum(l.cost) AS cost
    FROM numbered l LEFT JOIN (FROM numbered WHERE file_name IS NULL) f
        ON f.charge IS NOT DISTINCT FROM l.charge AND f.copy = l.copy
    WHERE l.file_name IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT project_id, invoice_date, count(*) AS facts, sum(cost) AS cost FROM cost_facts GROUP BY ALL
)
SELECT file_name, coalesce(e.project_id, s.project_id) AS project_id,
       coalesce(e.invoice_date, s.invoice_date) AS invoice_date,
       CASE WHEN lines IS NULL THEN 'no_export' WHEN facts IS NULL THEN 'not_stored'
            WHEN pairs = lines AND pairs = facts THEN 'equal' ELSE 'different' END AS status,
       coalesce(lines, 0) AS export_rows, coalesce(facts, 0) AS stored_rows,
       coalesce(pairs, 0) AS matched_rows, coalesce(e.cost, 0)::DECIMAL(25, 2) AS export_cost,
       coalesce(s.cost, 0)::DECIMAL(25, 2) AS stored_cost
FROM exported e FULL JOIN stored s ON e.project_id = s.project_id AND e.invoice_date = s.invoice_date
