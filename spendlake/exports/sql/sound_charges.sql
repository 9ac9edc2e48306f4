-- The lines of loadable exports that hold a complete charge to a project.
FROM ${data_lines}
WHERE status = 'ok' AND line_class = 'charge' AND NOT lacks_value AND invalid_values = 0
