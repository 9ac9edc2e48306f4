"""Tests for maintenance, file withdrawal, archiving and publishing on a small warehouse."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from spendlake import plans, reports
from spendlake.schemas import STAR_TABLES
from spendlake.sources import Warehouse, open_folder
from spendlake.sources.warehouse import Change
from tests.support.compare import rows_of, sorted_rows
from tests.support.stops import stopped_after_writing
from tests.support.tables import make_charge, make_staged_charge


def read_star_tables(spark, folder):
    return {
        table: sorted_rows(open_folder(spark, folder)[table]) for table in STAR_TABLES
    }


def list_data_files(folder):
    return sorted(Path(folder).glob("cost_facts/**/*.parquet"))


def test_maintenance_compacts_without_duplicates_and_preserves_unmanaged_directories(
    spark, data_set, warehouse_dir
):
    february = {"invoice_date": "2024-02-29"}
    plans.adopt_star(spark, data_set(), warehouse_dir)
    plans.maintain_warehouse(spark, warehouse_dir)
    for rows in (
        [make_staged_charge("a", 1), make_staged_charge("a", 2, **february)],
        [make_staged_charge("b", 1)],
    ):
        plans.load_staged(spark, data_set(staged_costs=rows), warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    Change(warehouse).append("cost_facts", warehouse.tables()["cost_facts"])
    unmanaged_dirs = [
        Path(warehouse_dir, "cost_facts", name)
        for name in ("v1-" + "0" * 32, "various")
    ]
    for folder in unmanaged_dirs:
        folder.mkdir()
    before = read_star_tables(spark, warehouse_dir)

    with stopped_after_writing("cost_facts"):
        plans.maintain_warehouse(spark, warehouse_dir)
    assert read_star_tables(spark, warehouse_dir) == before
    assert plans.maintain_warehouse(spark, warehouse_dir) == [
        f"file:{unmanaged_dirs[0]}"
    ]
    files = list_data_files(warehouse_dir)
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2]
    assert read_star_tables(spark, warehouse_dir) == before and all(
        map(Path.exists, unmanaged_dirs)
    )

    version = Warehouse(spark, warehouse_dir).commit.version
    plans.maintain_warehouse(spark, warehouse_dir)
    assert Warehouse(spark, warehouse_dir).commit.version == version
    assert list_data_files(warehouse_dir) == files


def test_withdrawing_file_restores_first_conflicting_charge(
    spark, data_set, warehouse_dir, both_plans
):
    credits = [
        make_staged_charge(name, 1, -cost, credit_type="Promo")
        for cost, name in enumerate("abcd", 1)
    ]
    batch = data_set(
        cost_facts=[make_charge(50)],
        staged_costs=[*credits, make_staged_charge("d", 2, 9)],
    )
    plans.adopt_star(spark, batch, warehouse_dir)
    plans.load_staged(spark, batch, warehouse_dir)
    with stopped_after_writing("cost_facts"):
        plans.withdraw_files(spark, batch, warehouse_dir, "a,b")

    changes = plans.withdraw_files(spark, batch, warehouse_dir, "a,b")
    assert sorted_rows(changes, "file_name", "action") == [
        ("a", "removed"),
        ("c", "restored"),
    ]
    assert plans.withdraw_files(spark, batch, warehouse_dir, "a,b").isEmpty()
    facts = open_folder(spark, warehouse_dir)["cost_facts"]
    assert sorted_rows(facts, "cost_id", "cost") == [(1, 50), (6, 9), (7, -3)]


def test_archiving_recovers_from_failure_between_commits(
    spark, data_set, warehouse_dir, tmp_path
):
    facts = [
        make_charge(11, "2023-04-14", project_id="old"),
        *[make_charge(12, "2023-03-31", sku_id=None)] * 2,
        make_charge(14, "2023-04-15"),
    ]
    projects = [(name, name.upper(), "org") for name in ("idle", "old", "p")]
    plans.adopt_star(
        spark, data_set(projects=projects, cost_facts=facts), warehouse_dir
    )
    archive_args = spark, warehouse_dir, str(tmp_path / "archive"), date(2023, 4, 15)
    with stopped_after_writing("cost_facts", times=2):
        plans.archive_invoices(*archive_args)
    for _ in range(2):
        assert sorted_rows(plans.archive_invoices(*archive_args)) == [
            ("project", "idle", "live", 0, 0, 0, 0),
            ("project", "old", "archive", 0, 1, 0, 11),
            ("project", "p", "both", 1, 2, 14, 24),
            ("service", "s", "both", 1, 3, 14, 35),
            ("sku", None, "none", 0, 2, 0, 24),
            ("sku", "k", "both", 1, 1, 14, 11),
        ]
    assert rows_of(reports.cost_by_project(spark, archive_args[2])) == [
        (11, "OLD"),
        (24, "P"),
    ]


def test_client_views_remain_valid_after_republishing(spark, data_set, tmp_path):
    output_dir = tmp_path / "Bo's star"
    plans.publish_star(spark, data_set(skus=[]), str(output_dir))
    with duckdb.connect() as client:
        client.execute((output_dir / "duckdb.sql").read_text())
        report_sql = (
            "SELECT project_name, sum(cost) FROM cost NATURAL JOIN project GROUP BY 1"
        )
        assert client.sql(report_sql).fetchall() == []
        facts = [
            make_charge("-1234.5", usage_unit=None),
            make_charge(9, usage_unit=""),
            *[make_charge(10)] * 2,
        ]
        plans.publish_star(spark, data_set(cost_facts=facts, skus=[]), str(output_dir))
        assert client.sql(report_sql).fetchall() == [("P", -1205.5)]

    column_stats = rows_of(plans.profile_published_star(spark, str(output_dir)))
    profile = {row[:2]: row[2:] for row in column_stats}
    assert len(profile) == 20
    assert profile["cost", "cost"] == (4, 0, 3, "-1234.50", "10.00", -1205.5)
    assert profile["cost", "usage_unit"] == (4, 1, 2, "", "hour", None)
    assert profile["cost", "invoice_date"] == (
        4,
        0,
        1,
        "2024-01-31",
        "2024-01-31",
        None,
    )
    assert profile["sku", "sku_id"] == (0, 0, 0, None, None, None)
