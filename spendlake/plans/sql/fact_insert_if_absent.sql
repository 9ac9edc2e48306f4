WITH charges AS ${complete_staged_costs}, candidates AS (FROM charges)
SELECT file_name, line_no,
       (SELECT coalesce(max(cost_id), 0) FROM cost_facts) + id_offset + line_no AS cost_id,
       * EXCLUDE (file_name, line_no, landed_at, id_offset)
FROM ${insertable_charges} JOIN ${id_offsets} USING (file_name)
