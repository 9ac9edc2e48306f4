"""Analytics on the star schema beyond the standard reports."""

from spendlake.insights.allocation import shared_cost_allocation
from spendlake.insights.breakdowns import (
    cost_subtotals,
    credit_coverage,
    hierarchy_cost_rollup,
    project_spend_concentration,
    service_month_matrix,
    top_services_per_project,
)
from spendlake.insights.commitments import commitment_sizing
from spendlake.insights.estimates import (
    approx_cost_quantiles,
    approx_service_reach,
    charge_audit_sample,
    heavy_spend_pairs,
)
from spendlake.insights.prices import (
    cost_change_drivers,
    robust_unit_price,
    sku_unit_price_trend,
)
from spendlake.insights.relations import (
    service_bundles,
    similar_projects,
    sku_lineage_groups,
)
from spendlake.insights.trends import (
    calendar_month_change,
    cost_spike_alerts,
    started_and_stopped_spend,
    sustained_growth_streaks,
)
from spendlake.insights.usage_periods import (
    continuous_usage_spans,
    daily_amortized_cost,
    late_billed_usage,
)

__all__ = [
    "approx_cost_quantiles",
    "approx_service_reach",
    "calendar_month_change",
    "charge_audit_sample",
    "commitment_sizing",
    "continuous_usage_spans",
    "cost_change_drivers",
    "cost_spike_alerts",
    "cost_subtotals",
    "credit_coverage",
    "daily_amortized_cost",
    "heavy_spend_pairs",
    "hierarchy_cost_rollup",
    "late_billed_usage",
    "project_spend_concentration",
    "robust_unit_price",
    "service_bundles",
    "service_month_matrix",
    "shared_cost_allocation",
    "similar_projects",
    "sku_lineage_groups",
    "sku_unit_price_trend",
    "started_and_stopped_spend",
    "sustained_growth_streaks",
    "top_services_per_project",
]
