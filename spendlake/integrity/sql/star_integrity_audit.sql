WITH findings(check_name, cost) AS (
    SELECT 'null_project', cost FROM cost_facts WHERE project_id IS NULL
    UNION ALL SELECT 'null_service', cost FROM cost_facts WHERE service_id IS NULL
    UNION ALL SELECT 'null_sku', cost FROM cost_facts WHERE sku_id IS NULL
    UNION ALL
    SELECT 'orphan_project', cost FROM cost_facts ANTI JOIN projects USING (project_id)
    WHERE project_id IS NOT NULL
    UNION ALL
    SELECT 'orphan_service', cost FROM cost_facts ANTI JOIN services USING (service_id)
    WHERE service_id IS NOT NULL
    UNION ALL
    SELECT 'orphan_sku', cost FROM cost_facts ANTI JOIN skus USING (sku_id) WHERE sku_id IS NOT NULL
    UNION ALL SELECT 'unused_project', 0 FROM projects ANTI JOIN cost_facts USING (project_id)
    UNION ALL SELECT 'unused_service', 0 FROM services ANTI JOIN cost_facts USING (service_id)
    UNION ALL SELECT 'unused_sku', 0 FROM skus ANTI JOIN cost_facts USING (sku_id)
    UNION ALL SELECT 'reversed_period', cost FROM cost_facts WHERE usage_end_date < usage_start_date
    UNION ALL
    SELECT 'repeated_key', cost FROM cost_facts WHERE ${charge_key} IS NOT NULL
    QUALIFY cost_id > min(cost_id) OVER (PARTITION BY ${charge_key})
), checks(check_name) AS (
    SELECT unnest([
        'null_project', 'null_service', 'null_sku',
        'orphan_project', 'orphan_service', 'orphan_sku',
        'unused_project', 'unused_service', 'unused_sku', 'repeated_key', 'reversed_period'
    ])
)
SELECT check_name, count(cost) AS row_count, coalesce(sum(cost), 0)::DECIMAL(25, 2) AS affected_cost
FROM checks LEFT JOIN findings USING (check_name)
GROUP BY ALL
