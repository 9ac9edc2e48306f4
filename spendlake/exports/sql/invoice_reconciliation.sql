WITH lines AS (
    SELECT file_name, line_no, cost,
           CASE WHEN cost IS NULL THEN 'unreadable'
                WHEN starts_with(line_text, ',,,') THEN if(cost_type = 'Total', 'total', 'rounding')
                WHEN line_class = 'not_project_specific' THEN 'fee'
                WHEN line_class = 'tax' THEN 'tax'
                ELSE 'charge' END AS kind
    FROM ${data_lines}
    WHERE line_text <> ''
)
SELECT file_name,
       (arg_max(cost, line_no) FILTER (kind = 'total'))::DECIMAL(25, 2) AS stated_total,
       coalesce(sum(cost) FILTER (kind = 'charge'), 0)::DECIMAL(25, 2) AS charge_cost,
       coalesce(sum(cost) FILTER (kind = 'tax'), 0)::DECIMAL(25, 2) AS tax_cost,
       coalesce(sum(cost) FILTER (kind = 'fee'), 0)::DECIMAL(25, 2) AS fee_cost,
       coalesce(sum(cost) FILTER (kind = 'rounding'), 0)::DECIMAL(25, 2) AS rounding_cost,
       (stated_total - charge_cost - tax_cost - fee_cost - rounding_cost)::DECIMAL(25, 2)
           AS difference,
       count(*) FILTER (kind = 'unreadable') AS unreadable_lines,
       coalesce(difference = 0, false) AS balanced
FROM ${export_file_manifest} LEFT JOIN lines USING (file_name)
WHERE header_line_no IS NOT NULL
GROUP BY file_name
