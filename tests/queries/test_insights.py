"""Tests for insights against hand-computed results, and approximations against exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from spendlake import insights
from tests.support.brute_force import reference_sigma_clip
from tests.support.compare import rows_of, run_sql, sorted_rows
from tests.support.tables import make_charge, make_monthly_charges


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_usage_charge(start_day, end_day, cost=1):
    period = {
        "usage_start_date": date(2024, 1, start_day),
        "usage_end_date": date(2024, 1, end_day),
    }
    return make_charge(cost, **period)


def test_shared_cost_allocation_assigns_remainder_to_lowest_ids(spark, data_set):
    costs = {"a": 1, "b": 1, "c": 1, "refunded": -5, None: "-0.05"}
    source = data_set(
        cost_facts=[make_charge(cost, project_id=p) for p, cost in costs.items()]
    )
    allocations = rows_of(
        insights.shared_cost_allocation(spark, source), "project_id", "allocated_cost"
    )
    assert {p: cost * 100 for p, cost in allocations} == {
        "a": -2,
        "b": -2,
        "c": -1,
        "refunded": 0,
    }


def test_main_credit_type_uses_monthly_totals_across_invoices(spark, data_set):
    recurring_credits = [
        make_charge(-3, day, credit_type="Twice")
        for day in ("2024-01-15", "2024-01-31")
    ]
    source = data_set(
        cost_facts=[
            make_charge(20),
            make_charge(-4, credit_type="Once"),
            *recurring_credits,
        ]
    )
    coverage = insights.credit_coverage(spark, source)
    assert rows_of(coverage, "coverage", "main_credit_type") == [(0.5, "Twice")]


def test_amortization_assigns_remainder_to_last_day(spark, data_set):
    source = data_set(
        cost_facts=[make_usage_charge(3, 1, cost=-1), make_usage_charge(5, 5, cost=2)]
    )
    daily_costs = rows_of(
        insights.daily_amortized_cost(spark, source), "usage_day", "daily_cost"
    )
    assert {day.day: cost * 100 for day, cost in daily_costs} == {
        1: -33,
        2: -33,
        3: -34,
        5: 200,
    }


def test_nested_and_adjacent_periods_merge_into_one_span(spark, data_set):
    source = data_set(
        cost_facts=[
            make_usage_charge(1, 10),
            make_usage_charge(2, 3),
            make_usage_charge(11, 12),
            make_usage_charge(14, 14),
        ]
    )
    spans = insights.continuous_usage_spans(spark, source)
    assert sorted_rows(spans, "span_start", "span_end", "overlap_days") == [
        (date(2024, 1, 1), date(2024, 1, 12), 2),
        (date(2024, 1, 14), date(2024, 1, 14), 0),
    ]


def test_month_without_charges_ends_growth_streak(spark, data_set):
    source = data_set(cost_facts=make_monthly_charges([1, 2, 3, None, 4, 5, 6, 7, 7]))
    streaks = insights.sustained_growth_streaks(spark, source)
    assert rows_of(streaks) == [("p", date(2023, 5, 1), date(2023, 8, 1), 3, 4, 7)]


def test_audit_sample_is_weighted_by_cost(spark, data_set):
    source = data_set(
        cost_facts=[
            make_charge(cost) for cost in ("0.10", "7.40", "-3", "0.01", "2.49")
        ]
    )
    sample = insights.charge_audit_sample(spark, source, sample_size=4)
    assert sorted_rows(sample, "cost_id", "hits") == [(2, 3), (5, 1)]


def test_commitment_sizing_covers_only_baseline_spend(spark, data_set):
    steady = make_monthly_charges([100] * 8 + [500, 40, None, None])
    seasonal = make_monthly_charges([100] * 8, service_id="seasonal")
    sizing = insights.commitment_sizing(spark, data_set(cost_facts=steady + seasonal))
    assert rows_of(sizing) == [
        ("p", "s", 100, 1340, 940 - 840, pytest.approx(940 / 1200))
    ]


def test_approx_service_reach_is_within_five_percent_of_exact_counts(spark, data_dir):
    exact_counts = run_sql(
        """
        SELECT service_id, date_trunc('month', invoice_date)::DATE AS month, count(*) AS facts,
               count(DISTINCT project_id) AS projects, count(DISTINCT sku_id) AS skus
        FROM cost_facts WHERE service_id IS NOT NULL GROUP BY service_id, ROLLUP (month)
        """,
        data_dir,
    )
    estimates = sorted_rows(insights.approx_service_reach(spark, data_dir))
    for estimate, expected in zip(estimates, sorted_rows(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_approx_quantiles_are_observed_costs_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT service_id, list(cost ORDER BY cost) AS costs FROM cost_facts
        WHERE credit_type IS NULL AND cost > 0 GROUP BY ALL
    """
    costs_by_service = dict(rows_of(run_sql(sql, data_dir)))
    estimates = rows_of(insights.approx_cost_quantiles(spark, data_dir))
    assert len(estimates) == len(costs_by_service)
    for service, count, *quantiles, max_cost in estimates:
        costs = costs_by_service[service]
        assert (count, max_cost) == (len(costs), costs[-1])
        for probability, cost in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(costs, cost) + 1
            max_rank = bisect_right(costs, cost)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_robust_unit_price_matches_exact_reference(spark, data_dir):
    sql = """
        SELECT sku_id, usage_unit, cost, usage_amount FROM cost_facts
        WHERE credit_type IS NULL AND sku_id IS NOT NULL AND usage_amount > 0 AND cost > 0
    """
    price_micros = defaultdict(list)
    for sku, unit, cost, usage in rows_of(run_sql(sql, data_dir)):
        price_micros[sku, unit].append(
            int(Fraction(cost) / Fraction(usage) * 10**6 + Fraction(1, 2))
        )
    actual = rows_of(insights.robust_unit_price(spark, data_dir))
    assert len(actual) == len(price_micros)
    for sku, unit, *stats in actual:
        inliers, passes = reference_sigma_clip(
            price_micros[sku, unit], sigmas=3, max_passes=10
        )
        assert stats[:3] == [
            len(inliers),
            len(price_micros[sku, unit]) - len(inliers),
            passes,
        ]
        expected_prices = [
            price / 10**6
            for price in (sum(inliers) / len(inliers), min(inliers), max(inliers))
        ]
        assert stats[3:] == pytest.approx(expected_prices, rel=1e-12)


def test_heavy_spend_pairs_threshold_is_inclusive(spark, data_set):
    facts = [make_charge(cost, sku_id=str(cost)) for cost in ("50.01", "25", "24.99")]
    pairs = insights.heavy_spend_pairs(
        spark, data_set(cost_facts=facts), Decimal("0.25")
    )
    assert sorted_rows(pairs, "sku_id", "overall_cost") == [("25", 100), ("50.01", 100)]
