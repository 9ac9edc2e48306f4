-- The ids on sound charges that neither their own export nor an earlier one names.
SELECT file_name, line_no, column_name, id
FROM (FROM ${sound_charges} UNPIVOT (id FOR column_name IN (project_id, service_id, sku_id)))
LEFT JOIN ${export_dimension_extract} ON column_name = dimension || '_id' AND id = entity_id
WHERE entity_id IS NULL OR first_file > file_name
