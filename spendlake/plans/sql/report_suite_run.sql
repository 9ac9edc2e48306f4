WITH reports(report, row_count, measure_total) AS (
    SELECT 'cost_by_service_project', count(*), sum(total_cost::DECIMAL(38, 2))
    FROM ${cost_by_service_project}
    UNION ALL
    SELECT 'cost_by_service', count(*), sum(total_cost::DECIMAL(38, 2))
    FROM ${cost_by_service}
    UNION ALL
    SELECT 'cost_by_project', count(*), sum(total_cost::DECIMAL(38, 2))
    FROM ${cost_by_project}
    UNION ALL
    SELECT 'monthly_cost', count(*), sum(monthly_cost::DECIMAL(38, 2))
    FROM ${monthly_cost}
    UNION ALL
    SELECT 'monthly_cost_by_project', count(*), sum(total_cost::DECIMAL(38, 2))
    FROM ${monthly_cost_by_project}
    UNION ALL
    SELECT 'monthly_cost_by_service', count(*), sum(service_cost::DECIMAL(38, 2))
    FROM ${monthly_cost_by_service}
    UNION ALL
    SELECT 'monthly_usage_cost_by_sku', count(*), sum(total_cost::DECIMAL(38, 2))
    FROM ${monthly_usage_cost_by_sku}
    UNION ALL
    SELECT 'monthly_cost_for_project', count(*), sum(total_cost::DECIMAL(38, 2))
    FROM ${monthly_cost_for_project}
    UNION ALL
    SELECT 'credit_savings', count(*), sum(saved_cost::DECIMAL(38, 2))
    FROM ${credit_savings}
    UNION ALL
    SELECT 'sku_usage_cost', count(*), sum(total_cost::DECIMAL(38, 2))
    FROM ${sku_usage_cost}
    UNION ALL
    SELECT 'top_cost_rows', count(*), sum(cost::DECIMAL(38, 2))
    FROM ${top_cost_rows}
    UNION ALL
    SELECT 'running_cost_growth', count(*), sum(running_cost::DECIMAL(38, 2))
    FROM ${running_cost_growth}
    UNION ALL
    SELECT 'row_percent_change', count(*), sum(percent_change::DECIMAL(38, 2))
    FROM ${row_percent_change}
    UNION ALL
    SELECT 'project_percent_change', count(*), sum(percent_change::DECIMAL(38, 2))
    FROM ${project_percent_change}
    UNION ALL
    SELECT 'service_percent_change', count(*), sum(percent_change::DECIMAL(38, 2))
    FROM ${service_percent_change}
)
SELECT report, row_count, coalesce(measure_total, 0)::DECIMAL(38, 2) AS measure_total FROM reports
