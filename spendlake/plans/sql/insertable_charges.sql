-- Of the rows in a table `candidates`, those that the unique key lets into cost_facts.
SELECT * EXCLUDE (charge_key)
FROM (SELECT *, ${charge_key} AS charge_key FROM candidates)
ANTI JOIN (SELECT ${charge_key} AS charge_key FROM cost_facts) USING (charge_key)
QUALIFY charge_key IS NULL
    OR row_number() OVER (PARTITION BY charge_key ORDER BY file_name, line_no) = 1
