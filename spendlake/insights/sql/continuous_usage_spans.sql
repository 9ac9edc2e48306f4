-- Lists every billed day; within a run of days, the day minus its rank stays the same.
WITH billed_days AS (
    SELECT project_id, sku_id, cost, usage_start_date,
           usage_start_date + unnest(range(usage_end_date - usage_start_date + 1))::INT AS day
    FROM cost_facts
    WHERE credit_type IS NULL AND project_id IS NOT NULL AND sku_id IS NOT NULL
), runs AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY project_id, sku_id ORDER BY day))::INT AS run
    FROM billed_days
)
SELECT project_id, sku_id, min(day) AS span_start, max(day) AS span_end,
       count(*) FILTER (day = usage_start_date) AS fact_count,
       (sum(cost) FILTER (day = usage_start_date))::DECIMAL(25, 2) AS total_cost,
       count(*) - count(DISTINCT day) AS overlap_days
FROM runs
GROUP BY project_id, sku_id, run
