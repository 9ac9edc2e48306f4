SELECT facts.*, project_name, project_hierarchy, service_name, sku_name
FROM ${facts_with_month} facts
LEFT JOIN projects USING (project_id)
LEFT JOIN services USING (service_id)
LEFT JOIN skus USING (sku_id)
