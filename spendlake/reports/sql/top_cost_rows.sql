SELECT invoice_date, cost, usage_amount, usage_unit, project_name, service_name
FROM cost_facts JOIN projects USING (project_id) JOIN services USING (service_id)
WHERE usage_amount IS NOT NULL AND cost > 0
ORDER BY cost DESC, service_name, cost_id
LIMIT 10
