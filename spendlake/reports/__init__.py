"""The standard cost reports and dashboard panels."""

from spendlake.reports.ad_hoc import ad_hoc_query
from spendlake.reports.invoice_changes import (
    panel_history,
    panel_project_percent_change,
    panel_service_percent_change,
    period_change_history,
    project_percent_change,
    service_percent_change,
)
from spendlake.reports.invoice_lines import (
    row_change_history,
    row_percent_change,
    running_cost_growth,
    running_cost_history,
    top_cost_rows,
)
from spendlake.reports.totals import (
    cost_by_project,
    cost_by_service,
    cost_by_service_project,
    credit_savings,
    monthly_cost,
    monthly_cost_by_project,
    monthly_cost_by_service,
    monthly_cost_for_project,
    monthly_usage_cost_by_sku,
    sku_usage_cost,
)

__all__ = [
    "ad_hoc_query",
    "cost_by_project",
    "cost_by_service",
    "cost_by_service_project",
    "credit_savings",
    "monthly_cost",
    "monthly_cost_by_project",
    "monthly_cost_by_service",
    "monthly_cost_for_project",
    "monthly_usage_cost_by_sku",
    "panel_history",
    "panel_project_percent_change",
    "panel_service_percent_change",
    "period_change_history",
    "project_percent_change",
    "row_change_history",
    "row_percent_change",
    "running_cost_growth",
    "running_cost_history",
    "service_percent_change",
    "sku_usage_cost",
    "top_cost_rows",
]
