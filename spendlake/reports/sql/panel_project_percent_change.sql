SELECT entity_name AS project_name, percent_change
FROM ${panel_history}
WHERE panel = 'project' AND invoice_date = DATE '2024-01-31'
ORDER BY position
