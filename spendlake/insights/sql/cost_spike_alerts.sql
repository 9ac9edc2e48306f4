WITH sums AS (
    SELECT project_id, service_id, month, sum(cost)::DECIMAL(25, 2) AS cost
    FROM ${facts_with_month}
    GROUP BY ALL
), histories AS (
    SELECT this.*, list(earlier.cost ORDER BY earlier.cost) AS history, count(*)::INT AS n
    FROM sums this JOIN sums earlier USING (project_id, service_id)
    WHERE date_diff('month', earlier.month, this.month) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT project_id, service_id, month, cost,
       ((history[(n + 1) // 2] + history[n // 2 + 1]) * 0.5)::DECIMAL(26, 3) AS baseline,
       n AS history_months
FROM histories
WHERE n >= 3 AND baseline > 0 AND cost > 2 * baseline AND cost > baseline + 10
