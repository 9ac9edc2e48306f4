WITH charges AS (
    SELECT *, ${charge_key} AS charge_key
    FROM (FROM cost_facts UNION ALL BY NAME FROM ${complete_staged_costs})
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY charge_key ORDER BY cost_id, file_name, line_no) AS n
    FROM charges
    WHERE charge_key IS NOT NULL
)
SELECT loser.file_name, loser.line_no, loser.cost, winner.cost_id AS winner_cost_id,
       winner.file_name AS winner_file, winner.line_no AS winner_line_no,
       (loser.cost - winner.cost)::DECIMAL(16, 2) AS cost_difference,
       loser.invoice_date = winner.invoice_date AS same_invoice
FROM ranked loser JOIN ranked winner USING (charge_key)
WHERE winner.n = 1 AND loser.n > 1 AND loser.cost_id IS NULL
