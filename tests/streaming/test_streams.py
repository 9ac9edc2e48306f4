"""Test each stream over multiple input batches, restarting from its checkpoint between runs."""

import os
from datetime import date
from itertools import count
from shutil import copytree, ignore_patterns

import pytest

from spendlake import plans, streaming
from spendlake.integrity.charge_keys import find_candidate_duplicates
from spendlake.plans import landing_ledger
from spendlake.runtime import files
from spendlake.sources import Warehouse, open_folder
from tests.support.compare import physical_plan, rows_of, sorted_rows
from tests.support.stops import stopped_after_writing
from tests.support.tables import (
    make_charge,
    make_export,
    make_export_line,
    make_staged_charge,
    write_exports,
    write_table,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def deliver(inbox):
    """Return a function that writes Parquet files to the inbox, with mtimes one second apart."""
    mtimes = count(1_700_000_000)

    def add_file(table, *rows):
        mtime = next(mtimes)
        write_table(inbox / f"{mtime}.parquet", table, rows)
        os.utime(inbox / f"{mtime}.parquet", (mtime, mtime))

    return add_file


@pytest.fixture
def run(spark, inbox, warehouse_dir):
    """Return a function that streams all available input and returns the warehouse tables."""

    def run_stream(stream, **kwargs):
        stream(
            spark, str(inbox), warehouse_dir=warehouse_dir, **kwargs
        ).awaitTermination()
        return Warehouse(spark, warehouse_dir).tables()

    return run_stream


def test_ingests_exports_exactly_once_despite_failure_and_late_arrival(inbox, run):
    # The truncated line and non-ISO date are deliberately malformed synthetic inputs.
    write_exports(inbox, {"b.csv": make_export(make_export_line("2"), "cut,off")})
    with stopped_after_writing("landed_charges"):
        run(streaming.ingest_exports)
    write_exports(
        inbox,
        {
            "a.csv": make_export(make_export_line("1")),
            "c.csv": make_export(invoice_date="May"),
        },
    )
    os.utime(inbox / "a.csv", (1_000_000_000, 1_000_000_000))
    tables = run(streaming.ingest_exports)
    charges = sorted_rows(tables["landed_charges"], "file_name", "cost")
    assert charges == [("a.csv", 1), ("b.csv", 2)]
    rejects = sorted_rows(tables["landed_rejects"], "file_name", "reason")
    assert rejects == [("b.csv", "malformed"), *[("c.csv", "bad_invoice_date")] * 3]


def test_deduplicates_charge_keys_across_batches(
    spark, data_set, warehouse_dir, deliver, run
):
    plans.adopt_star(
        spark, data_set(cost_facts=[make_charge(-1, credit_type="Old")]), warehouse_dir
    )
    deliver(
        "staged_costs",
        make_staged_charge("a", 1, -2, credit_type="New", landed_at="2024-02-02"),
        make_staged_charge("b", 1, -3, credit_type="New"),
        make_staged_charge("b", 2, -4, credit_type="Old"),
        make_staged_charge("b", 3, 5),
    )
    run(streaming.dedupe_charges)
    late_arrival = {"landed_at": "2030-01-01"}
    deliver(
        "staged_costs",
        make_staged_charge("c", 1, credit_type="New", **late_arrival),
        make_staged_charge("c", 2, 5, **late_arrival),
    )
    facts_df = run(streaming.dedupe_charges)["cost_facts"].orderBy("cost_id")
    assert rows_of(facts_df, "file_name", "cost") == [
        (None, -1),
        ("b", -3),
        ("b", 5),
        ("c", 5),
    ]


def test_monthly_totals_are_correct_after_failure_between_commit_and_checkpoint(
    data_set, deliver, run, monkeypatch
):
    source = data_set(services=[("s", "S"), ("twin", "S")])
    original_publish = files.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError("stopped by the test")

    deliver(
        "cost_facts",
        make_charge(1),
        make_charge(2, "2023-12-31"),
        make_charge(9, service_id="unknown"),
    )
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patcher.setattr(files, "publish_text", publish_then_fail)
        run(streaming.track_service_months, source=source)
    deliver("cost_facts", make_charge(4, "2023-12-15", service_id="twin"))
    assert sorted_rows(
        run(streaming.track_service_months, source=source)["service_months"]
    ) == [
        ("S", date(2023, 12, 1), 2, 6),
        ("S", date(2024, 1, 1), 1, 1),
    ]


def test_late_arriving_invoice_replaces_previous_invoice(deliver, run):
    deliver(
        "cost_facts",
        make_charge(30),
        make_charge(10, "2023-10-31"),
        make_charge(7, project_id="single"),
    )
    run(streaming.track_latest_invoices)
    deliver(
        "cost_facts",
        make_charge(20, "2023-12-31"),
        make_charge(5, "2023-10-31"),
        make_charge(10),
    )
    with stopped_after_writing("latest_invoices"):
        run(streaming.track_latest_invoices)
    assert sorted_rows(run(streaming.track_latest_invoices)["latest_invoices"]) == [
        ("p", date(2024, 1, 31), 40, date(2023, 12, 31), 20, 100),
        ("single", date(2024, 1, 31), 7, None, None, 0),
    ]


def test_alert_is_raised_once_when_total_crosses_threshold_repeatedly(
    spark, warehouse_dir, deliver, run
):
    february = {"invoice_date": "2024-02-29"}
    deliver(
        "staged_costs",
        make_staged_charge("a", 1, 60),
        make_staged_charge("a", 2, 40),
        make_staged_charge("a", 3, 3, **february),
    )
    deliver(
        "staged_costs",
        make_staged_charge("b", 1, -10),
        make_staged_charge("b", 2, 11),
        make_staged_charge("b", 3, -90),
    )
    deliver(
        "staged_costs",
        make_staged_charge("c", 1, 500),
        make_staged_charge("c", 2, 99, **february),
    )
    tables = run(
        streaming.raise_spend_alerts, threshold=100, pace=streaming.Pace(max_bytes=1)
    )
    assert Warehouse(spark, warehouse_dir).commit.version == 3
    alerts = sorted_rows(tables["spend_alerts"], "file_name", "line_no", "running_cost")
    assert alerts == [("b", 2, 101), ("c", 2, 102)]


def test_stream_restart_fails_when_checkpoint_is_missing(
    spark, inbox, tmp_path, warehouse_dir, deliver, run
):
    deliver("cost_facts", make_charge())
    run(streaming.track_latest_invoices)
    copy_dir = copytree(
        warehouse_dir, tmp_path / "copy", ignore=ignore_patterns("_streams")
    )
    with pytest.raises(Exception, match="lost its checkpoint"):
        streaming.track_latest_invoices(
            spark, str(inbox), str(copy_dir)
        ).awaitTermination()


def test_stream_with_trigger_interval_stays_active_and_reads_new_files(
    spark, inbox, warehouse_dir
):
    inbox.mkdir()
    trigger_config = streaming.Pace(interval="100 milliseconds")
    query = streaming.track_latest_invoices(
        spark, str(inbox), warehouse_dir, trigger_config
    )
    try:
        query.processAllAvailable()
        write_table(inbox / "_arriving", "cost_facts", [make_charge(3)])
        (inbox / "_arriving").rename(inbox / "arrived.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows_of(
        Warehouse(spark, warehouse_dir).tables()["latest_invoices"], "cost"
    ) == [(3,)]


def test_ingests_exports_recursively_exactly_once_when_mtime_changes_after_listing(
    spark, inbox, warehouse_dir, run, monkeypatch
):
    original_read = landing_ledger.read_listed_exports

    def touch_then_read(*args):
        os.utime(inbox / "_a.csv", (2_000_000_000, 2_000_000_000))
        return original_read(*args)

    monkeypatch.setattr(landing_ledger, "read_listed_exports", touch_then_read)
    write_exports(inbox, {"_a.csv": make_export(make_export_line("1")), "void.csv": []})
    write_exports(inbox / "region=east", {"b.csv": make_export(make_export_line("2"))})
    for _ in range(2):
        tables = run(streaming.ingest_exports, pace=streaming.Pace(max_bytes=1))
    assert Warehouse(spark, warehouse_dir).commit.version == 3
    ingested_files = sorted_rows(tables["landed_charges"], "file_name")
    assert ingested_files == [("_a.csv",), ("region=east/b.csv",)]
    assert rows_of(tables["landed_rejects"], "file_name", "reason") == [
        ("void.csv", "empty")
    ]


def test_duplicate_lookup_returns_only_matching_keys_without_sort_merge_join(
    spark, data_set, large_plans
):
    facts = [make_charge(credit_type=f"Promo {i}") for i in range(2000)]
    batch = [make_staged_charge("a", 1, **facts[7])]
    tables = open_folder(spark, data_set(cost_facts=facts, staged_costs=batch))
    candidates_df = find_candidate_duplicates(
        tables["cost_facts"], tables["staged_costs"]
    )
    assert "SortMergeJoin" not in physical_plan(candidates_df)
    assert rows_of(candidates_df, "credit_type") == [("Promo 7",)]


def test_single_project_batch_rewrites_one_bucket(deliver, run):
    deliver("cost_facts", *(make_charge(project_id=f"p{i}") for i in range(200)))
    old_paths = set(run(streaming.track_latest_invoices).locations["latest_invoices"])
    deliver("cost_facts", make_charge(project_id="p7"))
    tables = run(streaming.track_latest_invoices)
    assert (
        len(old_paths) > 20
        and len(old_paths - set(tables.locations["latest_invoices"])) == 1
    )
    assert sorted_rows(tables["latest_invoices"], "cost") == [(1,)] * 199 + [(2,)]
