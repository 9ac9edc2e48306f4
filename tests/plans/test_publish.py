from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spendlake import plans, reports
from spendlake.plain_sql import load_statement
from spendlake.reports.invoice_lines import (
    build_candidate_tables,
    compute_series_totals,
)
from spendlake.runtime.session import overriding
from spendlake.schemas import STAR_TABLES
from spendlake.sources import open_folder, write_output
from tests.support.compare import (
    assert_matches_sql,
    physical_plan,
    rows_of,
    sorted_rows,
)
from tests.support.settings import LARGE_TABLE_CONF
from tests.support.tables import make_charge, make_monthly_charges

# 400 series of six invoice lines, each series with a distinct cost.
MANY_SERIES = {
    "projects": [(f"p{i}", f"P{i}", "org") for i in range(20)],
    "skus": [(f"k{i}", f"K{i}") for i in range(20)],
    "cost_facts": [
        fact
        for n in range(400)
        for fact in make_monthly_charges(
            [n] * 6, project_id=f"p{n // 20}", sku_id=f"k{n % 20}"
        )
    ],
}


def test_suite_rerun_overwrites_reports_and_preserves_sort_order(
    spark, data_set, tmp_path
):
    costs = [20 + month * month for month in range(12)]
    source = data_set(cost_facts=make_monthly_charges(costs))
    output_dir = tmp_path / "reports"
    plans.report_suite_run(spark, source, str(output_dir))
    settings = plans.ReportSettings(
        min_cost=700, project_id="p", invoice_date=date(2023, 2, 28)
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summary_df = plans.report_suite_run(spark, source, str(output_dir), settings)

    metrics = {
        report: (row_count, total) for report, row_count, total in rows_of(summary_df)
    }
    assert sorted(metrics) == sorted(folder.name for folder in output_dir.iterdir())
    assert metrics["monthly_cost_for_project"] == (12, sum(costs))
    assert metrics["running_cost_growth"] == (1, sum(costs))
    assert metrics["service_percent_change"] == (1, 5)
    parts = [
        pq.read_table(path)
        for path in sorted(output_dir.glob("monthly_cost/*.parquet"))
    ]
    assert len(parts) > 1
    assert pa.concat_tables(parts)["monthly_cost"].to_pylist() == costs


def test_suite_materializes_only_tables_much_smaller_than_fact_table(
    spark, data_set, large_plans, monkeypatch
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    plans.report_suite_run(spark, data_set(**MANY_SERIES))
    assert max(row_counts) < len(MANY_SERIES["cost_facts"]) / 3


def test_suite_matches_standalone_reports_on_edge_cases(spark, data_set, tmp_path):
    valid_keys = {"project_id": "p0", "sku_id": "k0"}
    edge_cases = [
        {"cost": 9000, "sku_id": None},
        {"cost": 9001, "sku_id": "unknown"},
        {"cost": 9002, "project_id": None},
        {"cost": 9003, "project_id": "unknown"},
        {"cost": 9004, "service_id": None, "credit_type": ""},
        {"cost": 9005, "sku_id": "k1", "usage_amount": None},
        {"cost": 9006, "sku_id": "k2", "invoice_date": None},
        {"cost": -9006, "sku_id": "k2"},
        {"cost": None, "cost_type": None},
        *[{"cost_id": 0, "cost": -5, "credit_type": "Promotion"}] * 2,
    ]
    source = data_set(
        projects=[
            *MANY_SERIES["projects"],
            ("p0", "P0", "org"),
            (None, "No id", "org"),
        ],
        skus=[*MANY_SERIES["skus"][:-1], ("k19", None)],
        cost_facts=[
            *MANY_SERIES["cost_facts"],
            *(make_charge(**(valid_keys | row)) for row in edge_cases),
        ],
    )
    output_dir = tmp_path / "reports"
    with overriding(spark, LARGE_TABLE_CONF):
        plans.report_suite_run(
            spark, source, str(output_dir), plans.ReportSettings(project_id="p0")
        )

    assert len(list(output_dir.iterdir())) == 15
    for folder in output_dir.iterdir():
        report_kwargs = (
            {"project_id": "p0"} if folder.name == "monthly_cost_for_project" else {}
        )
        standalone_df = getattr(reports, folder.name)(spark, source, **report_kwargs)
        assert sorted_rows(pq.read_table(folder)) == sorted_rows(
            standalone_df
        ), folder.name


@pytest.mark.parametrize("known_series", [0, 1, 10, 12])
def test_candidates_include_top_cost_rows_regardless_of_matched_series_count(
    spark, data_set, known_series
):
    tied_charges = [make_charge(50, cost_type=f"type {i}") for i in range(known_series)]
    facts = [
        *tied_charges,
        make_charge(1, sku_id=None),
        make_charge(50, sku_id="unknown", cost_id=0, usage_amount=7),
    ]
    source = open_folder(spark, data_set(cost_facts=facts))
    tables = {table: source[table] for table in STAR_TABLES}
    candidate_tables = build_candidate_tables(
        tables["cost_facts"], compute_series_totals(tables["cost_facts"], tables)
    )
    top_df = reports.top_cost_rows(spark, tables | candidate_tables)
    assert rows_of(top_df) == rows_of(reports.top_cost_rows(spark, tables))


def test_suite_lists_all_reports_for_empty_star_tables(spark, data_set, both_plans):
    summary_df = plans.report_suite_run(
        spark, data_set(projects=[], services=[], skus=[])
    )
    assert rows_of(summary_df, "row_count", "measure_total") == [(0, 0)] * 15


def test_panel_refresh_drops_date_partitions_without_cost_increase(
    spark, data_set, tmp_path
):
    for costs in ([20, 30, 60], [20, 40, 40]):
        source = data_set(cost_facts=make_monthly_charges(costs))
        panels_df = plans.dashboard_panels_refresh(spark, source, str(tmp_path))
    assert sorted_rows(panels_df, "panel", "percent_change") == [
        ("project", 100),
        ("service", 100),
    ]
    partitions = [
        folder.name for folder in tmp_path.glob("dashboard_panels/invoice_date=*")
    ]
    assert partitions == ["invoice_date=2023-02-28"]


def test_wide_table_overwrites_only_month_partitions_in_input(
    spark, data_set, tmp_path
):
    for costs in ([1, 2], [None, 20, 30]):
        source = data_set(cost_facts=make_monthly_charges(costs))
        wide_df = plans.wide_cost_table(spark, source, str(tmp_path))
    assert sorted_rows(wide_df, "cost", "project_name") == [
        (1, "P"),
        (20, "P"),
        (30, "P"),
    ]
    assert len(list(tmp_path.glob("wide_costs/month=*"))) == 3


def test_wide_table_is_joined_and_written_without_sorting(
    spark, data_set, tmp_path, monkeypatch
):
    query_plans = {}

    def write_and_explain(df, folder, name, **options):
        written_df = write_output(df, folder, name, **options)
        df.collect()
        query_plans["joins"] = physical_plan(df).partition("== Initial Plan ==")[0]
        table_df = spark.read.parquet(f"{folder}/{name}")
        explain_sql = "EXPLAIN INSERT INTO {table} SELECT * FROM {table}"
        query_plans["write"] = spark.sql(explain_sql, table=table_df).first().plan
        return written_df

    monkeypatch.setattr("spendlake.plans.publish.write_output", write_and_explain)
    projects = [(f"p{i}", f"P{i}", "org") for i in range(2000)]
    source = data_set(projects=projects, cost_facts=MANY_SERIES["cost_facts"])
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        conf_before = spark.conf.getAll
        plans.wide_cost_table(spark, source, str(tmp_path))
        assert spark.conf.getAll == conf_before

    assert "Sort" not in query_plans["joins"]
    assert query_plans["joins"].rindex("BroadcastHashJoin") < query_plans[
        "joins"
    ].index("ShuffledHashJoin")
    assert "WriteFiles" in query_plans["write"] and "Sort" not in query_plans["write"]


def test_wide_table_preserves_edge_case_rows_when_partitions_exceed_open_file_limit(
    spark, data_set, both_plans
):
    source = data_set(
        projects=[
            ("p", "P", "org"),
            ("q", "Q", ""),
            ("q", "Q again", None),
            (None, "No id", ""),
        ],
        skus=[("k", None), ("", "Empty id")],
        cost_facts=[
            *make_monthly_charges(range(40)) * 2,
            *[make_charge(cost_id=0, project_id="q")] * 2,
            make_charge(project_id=None, service_id=None, sku_id=None),
            make_charge(project_id="unknown", sku_id=""),
            make_charge(None, None),
        ],
    )
    assert_matches_sql(
        plans.wide_cost_table(spark, source), load_statement("wide_cost_table"), source
    )
