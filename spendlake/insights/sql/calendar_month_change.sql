WITH calendar AS (
    SELECT project_id, unnest(generate_series(
        min(month), (SELECT max(month) FROM ${facts_with_month}), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM ${project_months}
    GROUP BY project_id
), filled AS (
    SELECT project_id, month, coalesce(cost, 0)::DECIMAL(25, 2) AS cost
    FROM calendar LEFT JOIN ${project_months} USING (project_id, month)
), compared AS (
    SELECT *, lag(cost) OVER series AS previous_month_cost,
           lag(cost, 12) OVER series AS previous_year_cost
    FROM filled
    WINDOW series AS (PARTITION BY project_id ORDER BY month)
)
SELECT *,
       (SELECT ${percent_change} FROM (SELECT previous_month_cost AS previous_cost))
           AS month_percent,
       (SELECT ${percent_change} FROM (SELECT previous_year_cost AS previous_cost)) AS year_percent
FROM compared
