WITH periods AS (
    SELECT service_id, (cost * 100)::BIGINT AS cents,
           greatest(usage_start_date, usage_end_date) AS last_day,
           abs(usage_end_date - usage_start_date) + 1 AS days
    FROM cost_facts
)
SELECT service_id, last_day - days_left::INT AS usage_day,
       (sum(cents // days + if(days_left = 0, cents % days, 0))::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(25, 2) AS daily_cost,
       count(*) AS active_facts
FROM (SELECT *, unnest(range(days)) AS days_left FROM periods)
GROUP BY ALL
