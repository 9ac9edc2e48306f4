"""Test reports and insights against hand-computed results, covering ties, nulls and boundaries."""

from datetime import date
from decimal import Decimal

import pytest

from spendlake import insights, reports
from tests.support.compare import rows_of, sorted_rows
from tests.support.tables import make_charge, make_monthly_charges

OCTOBER = date(2023, 10, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


@pytest.mark.parametrize(
    ("report", "table", "key"),
    [
        (reports.monthly_cost_by_project, "projects", "project_id"),
        (reports.monthly_cost_by_service, "services", "service_id"),
    ],
)
def test_monthly_costs_group_by_name_and_keep_zero_totals(
    spark, data_set, report, table, key
):
    costs = [("a", 5, "2024-01-15"), ("b", -5, "2024-01-31"), ("a", 3, "2023-10-31")]
    costs += [
        ("c", -2, "2024-01-31"),
        ("unknown", 9, "2024-01-31"),
        (None, 9, "2024-01-31"),
    ]
    facts = [
        make_charge(cost, day, **{key: entity_id}) for entity_id, cost, day in costs
    ]
    source = data_set(
        cost_facts=facts, **{table: [("a", "twin"), ("b", "twin"), ("c", "Twin")]}
    )
    expected = [("Twin", JANUARY, -2), ("twin", OCTOBER, 3), ("twin", JANUARY, 0)]
    assert rows_of(report(spark, source)) == expected


def test_credit_savings_preserve_sign_and_group_by_exact_credit_type(spark, data_set):
    credits = [("Promo", -4), ("Promo", -4), ("promo", 1), ("", -2), (None, 50)]
    facts = [
        make_charge(cost, credit_type=credit_type, project_id=None)
        for credit_type, cost in credits
    ]
    savings_df = reports.credit_savings(spark, data_set(cost_facts=facts))
    assert rows_of(savings_df) == [("promo", 1), ("", -2), ("Promo", -8)]


def test_sku_usage_sums_across_units_and_is_null_without_amounts(spark, data_set):
    facts = [
        make_charge(1, usage_amount=2),
        make_charge(1, usage_unit="byte"),
        make_charge(99, sku_id="unknown"),
    ]
    facts += [make_charge(2, sku_id=sku, usage_amount=None) for sku in "xy"]
    source = data_set(cost_facts=facts, skus=[("k", "K"), ("x", None), ("y", None)])
    assert rows_of(reports.sku_usage_cost(spark, source)) == [
        (None, None, 4),
        ("K", 3, 2),
    ]


def test_top_cost_rows_break_ties_by_service_name_then_id(spark, data_set, both_plans):
    tied = [
        make_charge(5, service_id=s, usage_amount=n)
        for n, s in enumerate(["low", "s", "s"])
    ]
    excluded = [
        make_charge(9, usage_amount=None),
        make_charge(9, project_id="x"),
        make_charge(9, service_id=None),
    ]
    facts = [
        *tied,
        *excluded,
        make_charge(0),
        make_charge(6, usage_amount=7, sku_id=None),
    ]
    source = data_set(cost_facts=facts, services=[("s", "S"), ("low", "a")])
    top_rows = rows_of(
        reports.top_cost_rows(spark, source), "cost", "service_name", "usage_amount"
    )
    assert top_rows == [(6, "S", 7), (5, "S", 1), (5, "S", 2), (5, "a", 0)]


def test_row_percent_change_uses_previous_row_by_invoice_date_usage_date_and_id(
    spark, data_set, both_plans
):
    facts = [
        make_charge(201),
        make_charge(200, usage_start_date="2023-12-31"),
        make_charge("199.50", "2023-10-31"),
        *(make_charge(cost) for cost in (0, "0.03", -10, -15)),
        *(make_charge(cost, sku_id="unknown") for cost in (1, 900)),
    ]
    increases_df = reports.row_percent_change(spark, data_set(cost_facts=facts))
    actual = rows_of(
        increases_df, "cost_id", "previous_month_running_costs", "percent_change"
    )
    assert actual == [(7, -10, 50), (5, 0, 3), (1, 200, 1)]


def test_period_change_compares_with_most_recent_prior_period(spark, data_set):
    days = ["2023-10-31", "2024-01-15", "2024-01-15", "2024-01-31"]
    facts = [
        make_charge(cost, day, project_id=None)
        for cost, day in zip([200, 100, 99, 199], days)
    ]
    history_df = reports.period_change_history(spark, data_set(cost_facts=facts))
    assert sorted_rows(
        history_df, "previous_invoice_date", "cost", "percent_change"
    ) == [
        (None, 200, 0),
        (date(2023, 10, 31), 199, -1),
        (date(2024, 1, 15), 199, 0),
    ]


def test_subtotal_level_distinguishes_null_ids_from_subtotals(spark, data_set):
    source = data_set(cost_facts=[make_charge(1), make_charge(2, project_id=None)])
    subtotals_df = insights.cost_subtotals(spark, source)
    assert sorted_rows(
        subtotals_df, "subtotal_level", "project_id", "row_count", "total_cost"
    ) == [
        *(
            (level, *group)
            for level in range(4)
            for group in [(None, 1, 2), ("p", 1, 1)]
        ),
        *((level, None, 2, 3) for level in range(4, 8)),
    ]


def test_hierarchy_rollup_drops_empty_segments_and_counts_unbilled_projects(
    spark, data_set
):
    projects = [
        ("p", "P", "org"),
        ("q", "Q", "/org//a/"),
        ("r", "R", "org/A"),
        ("z", "Z", "/"),
    ]
    facts = [
        make_charge(1),
        make_charge(2, project_id="q"),
        make_charge(4, project_id="z"),
    ]
    rollup_df = insights.hierarchy_cost_rollup(
        spark, data_set(cost_facts=facts, projects=projects)
    )
    assert sorted_rows(rollup_df) == [
        ("org", None, 1, 3, 1, 3),
        ("org/A", "org", 2, 1, 0, 0),
        ("org/a", "org", 2, 1, 2, 2),
    ]


def test_service_month_matrix_distinguishes_unbilled_from_net_zero_months(
    spark, data_set
):
    facts = [
        *make_monthly_charges([5, None, 7] + [None] * 9 + [99]),
        make_charge(-5, "2023-01-15"),
    ]
    matrix_df = insights.service_month_matrix(spark, data_set(cost_facts=facts))
    assert rows_of(matrix_df) == [("S", 0, None, 7, *[None] * 9, 7)]


def test_top_services_break_ties_by_id_and_report_share_of_project_total(
    spark, data_set
):
    facts = [
        make_charge(cost, service_id=service)
        for service, cost in zip("dcba", (4, 2, 2, 2))
    ]
    source = data_set(
        cost_facts=[
            *facts,
            make_charge(0, project_id="q", service_id="a"),
            make_charge(9, service_id="x"),
        ],
        projects=[("p", "P", "org"), ("q", "P", "org")],
        services=[(service, "Twin") for service in "abcd"],
    )
    top_df = insights.top_services_per_project(spark, source)
    assert sorted_rows(
        top_df, "project_id", "position", "service_id", "cost_share"
    ) == [
        ("p", 1, "d", 0.4),
        ("p", 2, "a", 0.2),
        ("p", 3, "b", 0.2),
        ("q", 1, "a", None),
    ]


def test_top_spenders_exclude_project_after_exactly_eighty_percent(
    spark, data_set, both_plans
):
    costs = {"c": 60, "b": 20, "a": 20, "zero": 0, None: 99}
    source = data_set(
        cost_facts=[make_charge(cost, project_id=key) for key, cost in costs.items()]
    )
    assert sorted_rows(insights.project_spend_concentration(spark, source)) == [
        ("a", 2, 20, 80, 0.8, True),
        ("b", 3, 20, 100, 1.0, False),
        ("c", 1, 60, 60, 0.6, True),
    ]


def test_billing_lag_uses_calendar_months_and_can_be_negative(spark, data_set):
    cost_by_date = {"2023-12-31": 1, "2024-02-01": 2, "2024-02-29": 4, "2024-07-31": -8}
    facts = [
        make_charge(cost, day, usage_start_date="2024-01-31")
        for day, cost in cost_by_date.items()
    ]
    actual = sorted_rows(insights.late_billed_usage(spark, data_set(cost_facts=facts)))
    assert actual == [
        (JANUARY, -1, 1, 1, 1),
        (JANUARY, 1, 2, 6, 7),
        (JANUARY, 6, 1, -8, -1),
    ]


def test_calendar_month_change_fills_gaps_through_latest_month_in_table(
    spark, data_set
):
    facts = [*make_monthly_charges([10, None, 3]), make_charge(1, project_id=None)]
    rows = sorted_rows(
        insights.calendar_month_change(spark, data_set(cost_facts=facts))
    )
    assert len(rows) == 13
    assert [row[2:] for row in rows[:3] + rows[-1:]] == [
        (10, None, None, 0, 0),
        (0, 10, None, -100, 0),
        (3, 0, None, 300, 0),
        (0, 0, 10, 0, -100),
    ]


def test_volume_and_price_effects_sum_exactly_to_cost_change(spark, data_set):
    facts = [
        make_charge("0.05", "2023-12-31", usage_amount=2),
        make_charge(1),
        make_charge(7, usage_unit=None),
        *(
            make_charge(99, credit_type="Promo"),
            make_charge(99, usage_amount=0),
            make_charge(99, "2024-02-01"),
        ),
    ]
    drivers_df = insights.cost_change_drivers(spark, data_set(cost_facts=facts))
    effects = sorted_rows(drivers_df, "usage_unit", "volume_effect", "price_effect")
    assert effects == [(None, 7, 0), ("hour", Decimal("-0.03"), Decimal("0.98"))]


def test_unit_price_compares_with_previous_billed_month_for_same_unit(spark, data_set):
    facts = [
        *make_monthly_charges([0, 2, None, 3], usage_amount=4),
        make_charge(9, usage_unit=None),
    ]
    trend_df = insights.sku_unit_price_trend(spark, data_set(cost_facts=facts)).orderBy(
        "month"
    )
    assert rows_of(trend_df, "unit_price", "previous_unit_price", "price_ratio") == [
        (0, None, None),
        (0.5, 0, None),
        (0.75, 0.5, 1.5),
        (9, None, None),
    ]


def test_detects_started_resumed_and_stopped_spend_for_zero_cost_charges(
    spark, data_set
):
    dates_by_sku = {
        None: ["2024-01-31"],
        "back": ["2023-10-31", "2024-01-01"],
        "gone": ["2023-12-31", "2024-02-29"],
        "steady": ["2023-12-01", "2024-01-31"],
    }
    facts = [
        make_charge(0, day, sku_id=sku)
        for sku, days in dates_by_sku.items()
        for day in days
    ]
    changes_df = insights.started_and_stopped_spend(spark, data_set(cost_facts=facts))
    assert sorted_rows(changes_df, "sku_id", "status", "last_billed_month") == [
        (None, "started", None),
        ("back", "resumed", OCTOBER),
        ("gone", "stopped", DECEMBER),
    ]


def test_cost_spike_must_strictly_exceed_both_thresholds(spark, data_set):
    costs = {
        "twice": [20, 20, 20, 40],
        "ten more": [5, 5, 5, 15],
        "too old": [20, 20, 20, None, None, None, None, 99],
        "free": [0, 0, 0, 99],
        "spike": [1, 20, "20.01", 30, "40.02"],
    }
    facts = [
        fact
        for key in costs
        for fact in make_monthly_charges(costs[key], project_id=key)
    ]
    alerts_df = insights.cost_spike_alerts(spark, data_set(cost_facts=facts))
    assert rows_of(alerts_df, "project_id", "baseline", "history_months") == [
        ("spike", Decimal("20.005"), 4)
    ]
