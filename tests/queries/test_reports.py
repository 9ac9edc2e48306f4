"""Tests for the standard reports on small fact tables against hand-computed results."""

import re
from datetime import date

from spendlake import reports
from tests.support.compare import physical_plan, rows_of, sorted_rows
from tests.support.tables import make_charge

NOVEMBER = "2023-11-30"
DECEMBER = "2023-12-31"
JANUARY = "2024-01-31"
FEBRUARY = "2024-02-29"


def test_projects_are_grouped_by_name_before_applying_threshold(spark, data_set):
    costs = {"a": 6, "b": 6, "c": 10, "d": 11, "unknown": 99, None: 99}
    source = data_set(
        projects=[
            ("a", "Twin", "o"),
            ("b", "Twin", "o"),
            ("c", "Ten", "o"),
            ("d", "twin", "o"),
        ],
        cost_facts=[
            make_charge(cost, project_id=project) for project, cost in costs.items()
        ],
    )
    assert rows_of(reports.cost_by_project(spark, source)) == [
        (11, "twin"),
        (12, "Twin"),
    ]
    assert rows_of(reports.cost_by_project(spark, source, min_cost=11)) == [
        (12, "Twin")
    ]
    assert rows_of(reports.monthly_cost(spark, source)) == [(date(2024, 1, 1), 231)]


def test_null_sku_names_are_grouped_and_sorted_last(spark, data_set):
    source = data_set(
        skus=[("k", "K"), ("x", None), ("y", None)],
        cost_facts=[
            make_charge(1),
            *(make_charge(2, sku_id=sku, usage_amount=None) for sku in "xy"),
        ],
    )
    report = reports.monthly_usage_cost_by_sku(spark, source)
    assert rows_of(report.drop("month")) == [("K", 1, 1), (None, None, 4)]


def test_rows_with_same_date_have_same_running_cost(spark, data_set, both_plans):
    facts = [
        make_charge(5, DECEMBER),
        make_charge(7),
        make_charge(-1),
        make_charge(-3, credit_type="Promo"),
    ]
    history = reports.running_cost_history(spark, data_set(cost_facts=facts))
    assert sorted_rows(history, "cost_id", "running_cost") == [
        (1, 5),
        (2, 11),
        (3, 11),
        (4, -3),
    ]


def test_peak_running_cost_ranks_first_despite_later_refund(
    spark, data_set, both_plans
):
    facts = [
        make_charge(900, DECEMBER),
        make_charge(-900),
        *(
            make_charge(25, cost_type=cost_type)
            for cost_type in ("A", "B", "B", "A", "C", "C")
        ),
        *(make_charge(5000, project_id=f"unknown-{n}") for n in range(3)),
    ]
    growth = reports.running_cost_growth(spark, data_set(cost_facts=facts), limit=3)
    assert rows_of(growth, "cost_id", "running_cost") == [(1, 900), (3, 50), (4, 50)]


def test_running_cost_growth_filters_by_project(spark, data_set):
    source = data_set(
        projects=[("p", "P", "org"), ("q", "Q", "org")],
        cost_facts=[make_charge(900), make_charge(20, project_id="q")],
    )
    growth = reports.running_cost_growth(spark, source, project_id="q")
    assert rows_of(growth, "project_name", "running_cost") == [("Q", 20)]


def test_percent_change_skips_missing_months_and_panels_also_skip_small_invoices(
    spark, data_set
):
    facts = [
        make_charge(20, "2023-06-30"),
        make_charge(4, NOVEMBER),
        make_charge(30),
        make_charge(999, FEBRUARY),
    ]
    source = data_set(cost_facts=facts)
    report = reports.project_percent_change(spark, source)
    assert rows_of(report) == [(30, "P", date(2024, 1, 31), 4, 650)]
    assert rows_of(reports.panel_project_percent_change(spark, source)) == [("P", 50)]
    february_panel = reports.panel_service_percent_change(
        spark, source, invoice_date=date(2024, 2, 29)
    )
    assert rows_of(february_panel) == [("S", 3230)]


def test_row_changes_are_ordered_by_invoice_date_usage_date_and_id(spark, data_set):
    facts = [
        make_charge(8, JANUARY, usage_start_date="2024-01-02"),
        make_charge(2, JANUARY),
        make_charge(4, JANUARY),
        make_charge(0, DECEMBER),
    ]
    history = reports.row_change_history(spark, data_set(cost_facts=facts))
    assert sorted_rows(history, "cost_id", "previous_cost_id", "percent_change") == [
        (1, 3, 100),
        (2, 4, 200),
        (3, 2, 100),
        (4, None, 0),
    ]


def test_ad_hoc_sql_resolves_table_names_and_short_aliases(spark, data_set):
    sql = """
        SELECT p.project_name, s.service_name, sum(c.cost) AS spent
        FROM cost c JOIN project p USING (project_id) JOIN services s USING (service_id)
        GROUP BY ALL
    """
    source = data_set(cost_facts=[make_charge(1), make_charge(2)])
    assert rows_of(reports.ad_hoc_query(spark, source, sql)) == [("P", "S", 3)]


def test_project_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(reports.monthly_cost_for_project(spark, sample_dir, "chosen"))
    assert "EqualTo(project_id,chosen)" in plan
    read_schema = re.search(r"ReadSchema: struct<(.*cost:.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "project_id",
        "service_id",
        "cost",
        "invoice_date",
    ]


def test_change_report_pushes_down_date_filter_and_uses_top_k_sort(spark, sample_dir):
    plan = physical_plan(reports.project_percent_change(spark, sample_dir))
    assert "LessThanOrEqual(invoice_date,2024-01-31)" in plan
    assert "TakeOrderedAndProject" in plan


def test_dimensions_above_size_limit_are_not_broadcast(spark, sample_dir, large_plans):
    assert "Broadcast" not in physical_plan(
        reports.cost_by_service_project(spark, sample_dir)
    )
