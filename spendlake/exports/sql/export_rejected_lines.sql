SELECT file_name, line_no,
       CASE WHEN invoice_date IS NULL THEN 'bad_file_date'
            WHEN NOT well_formed THEN 'malformed'
            WHEN lacks_value THEN 'missing_value'
            WHEN usage_start_date IS NULL OR usage_end_date IS NULL THEN 'bad_date'
            WHEN invalid_values > 0 THEN 'bad_amount' END AS reason,
       line_text
FROM ${data_lines}
WHERE line_class IN ('charge', 'malformed') AND reason IS NOT NULL
