SELECT cost_id, service_name, project_name, sku_name, invoice_date,
       credit_type, cost_type, sku_id, usage_unit, running_cost
FROM ${fully_named_facts} JOIN ${running_cost_history} USING (cost_id, invoice_date)
WHERE running_cost > 10
ORDER BY running_cost DESC, cost_id
LIMIT 100
