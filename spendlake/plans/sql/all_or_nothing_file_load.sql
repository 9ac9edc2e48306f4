WITH refused AS (
    SELECT file_name, count(DISTINCT line_no) AS bad_rows, min(line_no) AS first_bad_line
    FROM ${staged_constraint_violations}
    GROUP BY ALL
), candidates AS (
    FROM staged_costs ANTI JOIN refused USING (file_name)
), loaded AS (
    SELECT file_name, count(*) AS loaded_rows, sum(cost) AS loaded_cost
    FROM ${insertable_charges}
    GROUP BY ALL
)
SELECT file_name, if(bad_rows > 0, 'refused', 'loaded') AS status, staged_rows,
       coalesce(bad_rows, 0) AS bad_rows, first_bad_line, coalesce(loaded_rows, 0) AS loaded_rows,
       coalesce(loaded_cost, 0)::DECIMAL(25, 2) AS loaded_cost
FROM (SELECT file_name, count(*) AS staged_rows FROM staged_costs GROUP BY ALL)
LEFT JOIN refused USING (file_name)
LEFT JOIN loaded USING (file_name)
