WITH charges AS (
    SELECT *, (sum(cost) OVER (ORDER BY cost_id) * 100)::HUGEINT AS last_cent
    FROM cost_facts
    WHERE cost > 0
), points AS (
    SELECT (unnest(generate_series(1, 1000)) * max(last_cent) + 999) // 1000 AS cent FROM charges
)
SELECT cost_id, project_id, invoice_date, cost, count(*)::INT AS hits
FROM points ASOF JOIN charges ON cent <= last_cent
GROUP BY ALL
