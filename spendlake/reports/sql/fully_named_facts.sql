SELECT *
FROM cost_facts
JOIN projects USING (project_id)
JOIN services USING (service_id)
JOIN skus USING (sku_id)
