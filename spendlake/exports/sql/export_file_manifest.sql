WITH files AS (
    SELECT file_name, count(*) AS line_count,
           min(line_no) FILTER (starts_with(line_text, 'Billing account name')) AS header_line_no,
           arg_min(split_part(line_text, ',', 2), line_no)
               FILTER (line_no <= 8 AND line_text LIKE '%Invoice_date%') AS date_text
    FROM export_lines
    GROUP BY ALL
)
SELECT file_name, line_count, header_line_no,
       (SELECT count(*) FROM export_lines l
        WHERE l.file_name = files.file_name AND l.line_no > header_line_no) AS data_lines,
       CASE WHEN try_cast(date_text AS DATE)::TEXT = date_text AND date_text LIKE '____-__-__'
           THEN date_text::DATE END AS invoice_date,
       CASE WHEN header_line_no IS NULL THEN 'no_header'
            WHEN date_text IS NULL THEN 'no_invoice_date'
            WHEN invoice_date IS NULL THEN 'bad_invoice_date'
            ELSE 'ok' END AS status
FROM files
