"""Tests that queries which iterate, divide by a total or fit a model handle empty tables."""

import pytest

from spendlake import insights, models, plans, reports


@pytest.mark.parametrize(
    "query",
    [
        insights.approx_cost_quantiles,
        insights.approx_service_reach,
        insights.calendar_month_change,
        insights.charge_audit_sample,
        insights.heavy_spend_pairs,
        insights.project_spend_concentration,
        insights.robust_unit_price,
        insights.service_bundles,
        insights.shared_cost_allocation,
        insights.similar_projects,
        insights.sku_lineage_groups,
        models.cost_anomaly_ranking,
        models.expected_charge_model,
        models.project_cost_forecast,
        models.project_spend_segments,
        plans.all_or_nothing_file_load,
        plans.dashboard_panels_refresh,
        plans.fact_insert_if_absent,
        plans.restated_invoice_upsert,
        plans.wide_cost_table,
        reports.running_cost_growth,
    ],
)
def test_empty_input_returns_no_rows(spark, data_set, query):
    assert query(spark, data_set(projects=[], services=[], skus=[])).collect() == []
