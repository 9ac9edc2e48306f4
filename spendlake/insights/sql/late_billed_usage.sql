SELECT date_trunc('month', usage_start_date)::DATE AS usage_month,
       date_diff('month', usage_start_date, invoice_date)::INT AS months_late,
       count(*) AS row_count, sum(cost)::DECIMAL(25, 2) AS billed_cost,
       (sum(billed_cost) OVER (PARTITION BY usage_month ORDER BY months_late))::DECIMAL(25, 2)
           AS cumulative_cost
FROM cost_facts
GROUP BY usage_month, months_late
