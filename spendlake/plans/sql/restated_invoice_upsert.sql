WITH winning_rows AS (
    FROM ${complete_staged_costs}
    WHERE project_id IS NOT NULL
    QUALIFY file_name = first_value(file_name) OVER (
        PARTITION BY project_id, invoice_date ORDER BY landed_at DESC, file_name DESC
    )
), added AS (
    SELECT project_id, invoice_date, file_name,
           count(*) AS added_rows, sum(cost)::DECIMAL(25, 2) AS added_cost
    FROM winning_rows
    GROUP BY ALL
)
SELECT project_id, invoice_date, file_name, count(cost_id) AS removed_rows,
       coalesce(sum(cost), 0)::DECIMAL(25, 2) AS removed_cost, added_rows, added_cost
FROM added LEFT JOIN cost_facts USING (project_id, invoice_date)
GROUP BY ALL
