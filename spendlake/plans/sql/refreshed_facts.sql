-- The facts after a full refresh from the exports, with the names that won.
WITH charges AS ${sound_charges}, facts AS (
    FROM charges ANTI JOIN ${unoffered_ids} USING (file_name, line_no)
    QUALIFY ${charge_key} IS NULL
        OR row_number() OVER (PARTITION BY ${charge_key} ORDER BY file_name, line_no) = 1
), names AS ${export_dimension_extract}
SELECT file_name, line_no, id_offset + line_no AS cost_id,
       credit_type, cost_type, usage_start_date, usage_end_date, usage_amount, usage_unit,
       project_id, service_id, sku_id, unrounded_cost, cost, invoice_date,
       p.entity_name AS project_name, p.hierarchy AS project_hierarchy,
       s.entity_name AS service_name, k.entity_name AS sku_name
FROM facts
JOIN ${id_offsets} USING (file_name)
LEFT JOIN names p ON p.dimension = 'project' AND p.entity_id = project_id
LEFT JOIN names s ON s.dimension = 'service' AND s.entity_id = service_id
LEFT JOIN names k ON k.dimension = 'sku' AND k.entity_id = sku_id
