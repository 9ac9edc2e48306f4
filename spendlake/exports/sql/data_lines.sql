-- Every line after a header, with its file's date and status, its class and its typed fields.
WITH lines AS (
    SELECT file_name, line_no, line_text, invoice_date, status,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM export_lines JOIN ${export_file_manifest} USING (file_name)
    WHERE line_no > header_line_no
), split AS (
    SELECT *, len(raw) >= 17 AND array_to_string(raw, ',') = line_text AS well_formed,
           CASE WHEN well_formed THEN [
               nullif(replace(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ',', ''), '')
               FOR f IN raw
           ] END AS v
    FROM lines
), converted AS (
    SELECT *,
           [CASE WHEN try_cast(f AS DATE)::TEXT = f AND f LIKE '____-__-__'
                THEN try_cast(f AS DATE) END FOR f IN [v[12], v[13]]] AS dates,
           [CASE WHEN regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(try_cast(f AS DECIMAL(38, 2)) AS DECIMAL(15, 2)) END
            FOR f IN [v[14], v[16], v[17]]] AS amounts
    FROM split
)
SELECT file_name, line_no, line_text, status, well_formed,
       v[2] AS account_id, v[3] AS project_name, v[4] AS project_id, v[5] AS project_hierarchy,
       v[6] AS service_name, v[7] AS service_id, v[8] AS sku_name, v[9] AS sku_id,
       v[10] AS credit_type, v[11] AS cost_type,
       dates[1] AS usage_start_date, dates[2] AS usage_end_date,
       amounts[1] AS usage_amount, v[15] AS usage_unit,
       amounts[2] AS unrounded_cost, amounts[3] AS cost, invoice_date,
       (list_count([v[12], v[13], v[14], v[16], v[17]])
           - list_count(dates) - list_count(amounts))::INT AS invalid_values,
       list_count([v[12], v[13], v[16], v[17]]) < 4 AS lacks_value,
       CASE WHEN contains(line_text, 'Charges not specific to a project')
                THEN 'not_project_specific'
            WHEN starts_with(line_text, ',,,') THEN 'closing'
            WHEN contains(line_text, ',Tax,') THEN 'tax'
            WHEN NOT well_formed THEN 'malformed'
            WHEN project_id IS NULL THEN 'no_project'
            ELSE 'charge' END AS line_class
FROM converted
