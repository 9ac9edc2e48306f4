SELECT cost_id, service_name, project_name, sku_name, invoice_date,
       cost, previous_cost AS previous_month_running_costs, percent_change
FROM ${fully_named_facts} JOIN ${row_change_history} USING (cost_id, cost)
WHERE percent_change > 0
ORDER BY percent_change DESC, cost_id
LIMIT 10
