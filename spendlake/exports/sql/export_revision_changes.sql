WITH lines AS (
    SELECT *, line_class = 'charge' AND NOT lacks_value AND invalid_values = 0 AS is_sound
    FROM ${data_lines} JOIN export_lines USING (file_name, line_no, line_text)
    WHERE status = 'ok'
), revisions AS (
    SELECT account_id, file_name, invoice_date, lag(file_name) OVER arrivals AS previous_file,
           last_value(file_name) OVER (arrivals ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
               AS kept_file
    FROM lines
    WHERE account_id IS NOT NULL
    GROUP BY account_id, file_name, invoice_date
    WINDOW arrivals AS (PARTITION BY account_id, invoice_date ORDER BY max(landed_at), file_name)
    QUALIFY previous_file IS NOT NULL
), signed AS (
    SELECT r.account_id, r.file_name, if(l.file_name = r.file_name, 1, -1) AS sign, is_sound, cost,
           row(credit_type, cost_type, usage_start_date, usage_end_date, usage_amount, usage_unit,
               project_id, service_id, sku_id, unrounded_cost, cost) AS charge,
           row(project_name, project_hierarchy, service_name, sku_name,
               if(is_sound OR line_class = 'no_project', NULL, line_text)) AS wording
    FROM revisions r JOIN lines l
        ON l.file_name IN (r.file_name, previous_file)
        AND coalesce(l.account_id, r.account_id) = r.account_id
    WHERE line_class IN ('charge', 'malformed', 'no_project')
), charges AS (
    SELECT account_id, file_name, sum(greatest(surplus, 0)) AS added,
           sum(greatest(-surplus, 0)) AS removed, sum(surplus * cost::DECIMAL(25, 2)) AS change
    FROM (SELECT account_id, file_name, charge, cost, sum(sign)::BIGINT AS surplus
          FROM signed WHERE is_sound GROUP BY ALL)
    GROUP BY ALL
), texts AS (
    SELECT account_id, file_name, sum(abs(surplus)) AS differing
    FROM (SELECT account_id, file_name, charge, wording, sum(sign) AS surplus FROM signed GROUP BY ALL)
    GROUP BY ALL
)
SELECT account_id, file_name, invoice_date, previous_file, kept_file,
       coalesce(added, 0)::BIGINT AS added_charges, coalesce(removed, 0)::BIGINT AS removed_charges,
       coalesce(change, 0)::DECIMAL(25, 2) AS cost_change,
       coalesce(differing, 0)::BIGINT AS differing_lines,
       if(differing_lines = 0, 'copy', 'correction') AS verdict
FROM revisions LEFT JOIN charges USING (account_id, file_name) LEFT JOIN texts USING (account_id, file_name)
