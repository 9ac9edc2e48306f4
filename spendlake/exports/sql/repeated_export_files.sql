WITH bodies AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS body FROM ${data_lines} GROUP BY ALL
)
SELECT file_name, min(file_name) OVER (PARTITION BY body) AS original_file, len(body) AS data_lines
FROM bodies
QUALIFY file_name <> original_file
