SELECT entity_name AS service_name, percent_change
FROM ${panel_history}
WHERE panel = 'service' AND invoice_date = DATE '2024-01-31'
ORDER BY position
