"""Tests for the models on held-out invoices and synthetic spend patterns."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake import models
from spendlake.schemas import AMOUNT
from spendlake.sources import open_folder
from tests.support.compare import rows_of, run_sql, sorted_rows
from tests.support.tables import make_charge, make_monthly_charges


def with_altered_future_costs(spark, data_dir):
    """Return a source with the facts repartitioned and costs tripled from 2024 onward."""
    cost = F.when(F.year("invoice_date") >= 2024, F.col("cost") * 3).otherwise(
        F.col("cost")
    )
    facts = open_folder(spark, data_dir)["cost_facts"].repartition(3)
    cost_columns = dict.fromkeys(["cost", "unrounded_cost"], cost.cast(AMOUNT))
    return {"cost_facts": facts.withColumns(cost_columns)}


def test_trend_detects_one_cent_slope_on_large_costs(spark, data_set):
    rising = make_monthly_charges(
        ["9999999999999.01", None, "9999999999999.03", "9999999999999.04"]
    )
    flat = make_monthly_charges(["0.10"] * 3, project_id="flat")
    trends = models.project_cost_trend(spark, data_set(cost_facts=rising + flat))
    assert sorted_rows(trends, "project_id", "monthly_slope", "r_squared") == [
        ("flat", 0, None),
        ("p", pytest.approx(0.01), pytest.approx(1)),
    ]


def test_forecast_outperforms_prior_year_mean_baseline(spark, sample_dir):
    sql = """
        SELECT project_id, sum(cost)::DOUBLE / 12 AS mean FROM cost_facts
        WHERE project_id IS NOT NULL AND year(invoice_date) = 2023
        GROUP BY ALL HAVING max(month(invoice_date)) = 12
    """
    means = dict(rows_of(run_sql(sql, sample_dir)))
    rows = rows_of(models.project_cost_forecast(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == [
        (project, date(2024, month, 1))
        for project in sorted(means)
        for month in (1, 2, 3)
    ]
    error = sum(abs(float(actual) - forecast) for _, _, actual, forecast in rows)
    assert error < sum(
        abs(float(actual) - means[project]) for project, _, actual, _ in rows
    )


def test_expected_charge_model_outperforms_mean_sku_price_baseline(spark, sample_dir):
    sql = """
        SELECT cost_id, cost::DOUBLE - usage_amount::DOUBLE
            * (sum(cost) FILTER (year(invoice_date) < 2024) OVER sku)::DOUBLE
            / (sum(usage_amount) FILTER (year(invoice_date) < 2024) OVER sku)::DOUBLE AS excess
        FROM cost_facts
        WHERE credit_type IS NULL AND sku_id IS NOT NULL AND usage_amount > 0 AND cost > 0
        WINDOW sku AS (PARTITION BY sku_id)
        QUALIFY year(invoice_date) >= 2024
    """
    baseline_errors = dict(rows_of(run_sql(sql, sample_dir)))
    model_errors = dict(
        rows_of(
            models.expected_charge_model(spark, sample_dir), "cost_id", "excess_cost"
        )
    )
    assert model_errors.keys() == baseline_errors.keys()
    comparable_ids = [
        cost_id for cost_id, excess in baseline_errors.items() if excess is not None
    ]
    assert sum(abs(model_errors[cost_id]) for cost_id in comparable_ids) < sum(
        abs(baseline_errors[cost_id]) for cost_id in comparable_ids
    )


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (models.project_cost_forecast, ("project_id", "month", "forecast_cost")),
        (models.expected_charge_model, ("cost_id", "expected_cost")),
    ],
)
def test_predictions_are_independent_of_future_costs_and_partitioning(
    spark, sample_dir, model, columns
):
    altered = model(spark, with_altered_future_costs(spark, sample_dir))
    assert sorted_rows(altered, *columns) == sorted_rows(
        model(spark, sample_dir), *columns
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (models.project_cost_forecast, "forecast_cost"),
        (models.expected_charge_model, "expected_cost"),
        (models.project_spend_segments, "distance"),
        (models.cost_anomaly_ranking, "score"),
    ],
)
def test_edge_case_rows_produce_finite_values(
    spark, awkward_dir, large_plans, model, column
):
    rows = rows_of(model(spark, awkward_dir), column)
    assert rows and all(math.isfinite(value) for (value,) in rows)


def test_expected_charge_model_detects_overcharge_and_uses_service_price_for_new_sku(
    spark, data_set
):
    training_facts = make_monthly_charges([20] * 10 + [90, 20], usage_amount=10)
    holdout_facts = [
        make_charge(50, usage_amount=10),
        make_charge(8, usage_amount=4, sku_id="new"),
    ]
    predictions = models.expected_charge_model(
        spark, data_set(cost_facts=training_facts + holdout_facts)
    )
    assert sorted_rows(predictions, "cost_id", "excess_cost") == [(13, 30.0), (14, 0.0)]


def test_segments_are_compact_converged_and_deterministic(spark, sample_dir):
    sql = """
        SELECT project_id, service_id, sum(cost)::DOUBLE AS cost FROM cost_facts
        WHERE cost > 0 AND project_id IS NOT NULL AND service_id IS NOT NULL GROUP BY ALL
    """
    costs = run_sql(sql, sample_dir).to_pandas()
    costs = costs.pivot(index="project_id", columns="service_id", values="cost").fillna(
        0
    )
    spend_shares = costs.div(costs.sum(axis=1), axis=0)
    result = models.project_spend_segments(spark, sample_dir).toArrow()
    assignments = result.to_pandas().set_index("project_id").sort_index()
    assert list(assignments.index) == list(spend_shares.index) and set(
        assignments.segment
    ) == set(range(6))

    def compute_centroid_distances(labels):
        return np.linalg.norm(
            spend_shares - spend_shares.groupby(labels).transform("mean"), axis=1
        )

    assigned_distances = compute_centroid_distances(assignments.segment)
    assert list(assignments.distance) == pytest.approx(
        list(assigned_distances), abs=1e-7
    )
    centroids = spend_shares.groupby(assignments.segment).mean().to_numpy()
    min_distances = np.linalg.norm(
        spend_shares.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.mean(min_distances < assigned_distances - 1e-9) <= 0.02
    top_service = spend_shares.idxmax(axis=1)
    most_frequent = (
        top_service.value_counts().sort_index().nlargest(5, keep="first").index
    )
    baseline_labels = top_service.where(top_service.isin(most_frequent), "other")
    assert sum(assigned_distances**2) <= sum(
        compute_centroid_distances(baseline_labels) ** 2
    )

    repartitioned = {
        "cost_facts": open_folder(spark, sample_dir)["cost_facts"].repartition(5)
    }
    assert sorted_rows(
        models.project_spend_segments(spark, repartitioned)
    ) == sorted_rows(result)


def test_injected_anomalies_rank_highest_with_expected_causes(spark, data_set):
    def make_year_of_charges(project, october_overrides=None):
        """Build a year of steady spend with a one-third December rise common to all projects."""
        costs = [100, 102, 99, 101, 100, 103, 98, 100, 101, 100, 100, 135]
        facts = [
            fact | {"usage_amount": fact["cost"]}
            for fact in make_monthly_charges(costs, project_id=project)
        ]
        facts[9] |= october_overrides or {}
        return facts

    facts = [
        *(fact for i in range(8) for fact in make_year_of_charges(f"steady-{i}")),
        *make_year_of_charges("usage", {"cost": 600, "usage_amount": 600}),
        *make_year_of_charges("price", {"cost": 500}),
        *make_year_of_charges("new_spend"),
        make_charge(
            700, "2023-10-31", project_id="new_spend", service_id="gpu", sku_id="card"
        ),
        *make_year_of_charges("credits"),
        make_charge(-400, "2023-10-31", project_id="credits", credit_type="Promo"),
    ]
    ranking = models.cost_anomaly_ranking(spark, data_set(cost_facts=facts), limit=4)
    assert sorted_rows(ranking, "project_id", "likely_cause", "month") == [
        (cause, cause, date(2023, 10, 1))
        for cause in ("credits", "new_spend", "price", "usage")
    ]


def test_anomalies_in_new_recent_dormant_and_stopped_projects_rank_highest(
    spark, data_set
):
    costs = {
        f"steady-{n}": [None] * (n % 4) + [100 + n, 104, 97] * 4 for n in range(40)
    } | {
        "new": [None] * 9 + [1_000_000] * 3,
        "young": [None] * 10 + [100, 1_000_000],
        "dormant": [100] * 3 + [None] * 8 + [1_000_000],
        "stopped": [100_000] * 8,
        "returning": [100] * 3 + [None] * 8 + [100],
    }
    facts = [
        fact | {"usage_amount": fact["cost"]}
        for project, monthly_costs in costs.items()
        for fact in make_monthly_charges(monthly_costs[:12], project_id=project)
    ]
    ranking = models.cost_anomaly_ranking(spark, data_set(cost_facts=facts), limit=1000)
    ranked_rows = rows_of(ranking, "project_id", "month", "likely_cause")
    assert sorted(ranked_rows[:4]) == [
        ("dormant", date(2023, 12, 1), "usage"),
        ("new", date(2023, 10, 1), "new_spend"),
        ("stopped", date(2023, 9, 1), "stopped_spend"),
        ("young", date(2023, 12, 1), "usage"),
    ]
    assert len(ranked_rows) == len(facts) + 8 + 4 + 8


def test_forecast_trains_on_full_invoice_history(spark, data_set):
    facts = [
        make_charge(5000, "2015-01-31"),
        make_charge(5000, "2015-02-28"),
        make_charge(100, "2023-12-31"),
    ]
    forecast = models.project_cost_forecast(
        spark, data_set(cost_facts=facts), horizon=1
    )
    assert rows_of(forecast, "forecast_cost") == [(5000,)]
