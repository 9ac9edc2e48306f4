SELECT project_id, count(*)::INT AS month_count, max(month) AS last_month,
       regr_slope(cost, x) AS monthly_slope,
       avg(cost) + monthly_slope * (max(x) + 1 - avg(x)) AS next_month_cost,
       CASE WHEN min(cost) < max(cost) THEN regr_r2(cost, x) END AS r_squared
FROM (SELECT *, date_diff('month', DATE '2024-01-01', month) AS x FROM ${project_months})
GROUP BY project_id
HAVING count(*) >= 3
