WITH covered AS (
    SELECT DISTINCT account_id, date_trunc('month', invoice_date)::DATE AS covered_month
    FROM ${data_lines}
    WHERE status = 'ok' AND account_id IS NOT NULL
), calendar AS (
    SELECT account_id,
           unnest(range(min(covered_month), max(covered_month), INTERVAL 1 MONTH))::DATE AS month
    FROM covered
    GROUP BY account_id
)
SELECT account_id, month,
       max(covered_month) FILTER (covered_month < month) AS previous_month,
       min(covered_month) FILTER (covered_month > month) AS next_month
FROM calendar JOIN covered USING (account_id)
GROUP BY ALL
HAVING bool_and(covered_month <> month)
