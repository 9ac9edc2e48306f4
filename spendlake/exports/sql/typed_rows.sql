-- Every well-formed data line as a typed row.
SELECT * EXCLUDE (line_text, status, well_formed, account_id, lacks_value, line_class)
FROM ${data_lines}
WHERE well_formed
