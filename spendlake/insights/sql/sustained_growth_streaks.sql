WITH rises AS (
    SELECT this.*, earlier.month AS earlier_month, earlier.cost AS earlier_cost,
           this.month - to_months(
               (row_number() OVER (PARTITION BY this.project_id ORDER BY this.month))::INT
           ) AS run
    FROM ${project_months} this JOIN ${project_months} earlier
        ON this.project_id = earlier.project_id AND this.month = earlier.month + INTERVAL 1 MONTH
    WHERE this.cost > earlier.cost
)
SELECT project_id, min(earlier_month) AS start_month, max(month) AS end_month,
       count(*)::INT AS rises,
       first(earlier_cost ORDER BY month) AS start_cost, last(cost ORDER BY month) AS end_cost
FROM rises
GROUP BY project_id, run
HAVING count(*) >= 3
