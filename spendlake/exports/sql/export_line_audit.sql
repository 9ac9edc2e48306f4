SELECT file_name, coalesce(line_class, 'preamble') AS line_class, count(*) AS line_count
FROM export_lines LEFT JOIN ${data_lines} USING (file_name, line_no)
GROUP BY ALL
