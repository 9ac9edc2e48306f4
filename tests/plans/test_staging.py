import os

from spendlake import plans, reports
from spendlake.plain_sql import expand_includes
from spendlake.plans.summaries import get_loaded_facts_with_names
from spendlake.sources import open_folder
from tests.support.awkward import make_edge_case_exports
from tests.support.compare import assert_matches_sql, rows_of, sorted_rows
from tests.support.tables import (
    make_charge,
    make_export,
    make_export_line,
    write_exports,
)


def test_archive_stage_and_merge_matches_direct_load(
    spark, tmp_path, warehouse_dir, awkward_dir
):
    batch_dir = str(tmp_path / "batch")
    plans.archive_exports(
        spark, write_exports(tmp_path / "landing", make_edge_case_exports()), batch_dir
    )
    archived_df, original_df = (
        open_folder(spark, path)["export_lines"] for path in (batch_dir, awkward_dir)
    )
    assert sorted_rows(archived_df.drop("landed_at")) == sorted_rows(
        original_df.drop("landed_at")
    )

    plans.stage_exports(spark, batch_dir, batch_dir)
    facts_df = get_loaded_facts_with_names(
        plans.load_staged(spark, batch_dir, warehouse_dir)
    ).drop("cost_id")
    reference_sql = expand_includes(
        "SELECT * EXCLUDE (cost_id) FROM ${refreshed_facts}"
    )
    assert_matches_sql(facts_df, reference_sql, awkward_dir)


def test_restatement_from_latest_export_can_be_dry_run_then_applied(
    spark, tmp_path, warehouse_dir, data_set
):
    plans.adopt_star(spark, data_set(cost_facts=[make_charge(20)]), warehouse_dir)
    versions = {
        "a.csv": make_export(make_export_line("40")),
        "b.csv": make_export(make_export_line("30")),
    }
    landing = write_exports(tmp_path / "landing", versions)
    batch_dir = str(tmp_path / "batch")
    os.utime(f"{landing}/b.csv", (1_700_000_000, 1_700_000_000))
    plans.archive_exports(spark, landing, batch_dir)
    plans.stage_exports(spark, batch_dir, batch_dir)

    dry_run_df = plans.restated_invoice_upsert(spark, batch_dir, warehouse_dir)
    assert rows_of(reports.cost_by_project(spark, warehouse_dir)) == [(20, "P")]
    assert rows_of(plans.restate_invoices(spark, batch_dir, warehouse_dir)) == rows_of(
        dry_run_df
    )
    assert rows_of(reports.cost_by_project(spark, warehouse_dir)) == [(40, "P")]


def test_staging_records_correct_reason_for_skipped_files_and_invalid_lines(
    spark, tmp_path, warehouse_dir
):
    # Synthetic exports with deliberately invalid data.
    invalid_lines = [
        make_export_line("7", usage_end_date="soon"),
        make_export_line("8", usage_amount="lots"),
    ]
    exports = {
        "a.csv": make_export(*invalid_lines, make_export_line("9")),
        "b.csv": ["Not an export"],
        "c.csv": [],
    }
    batch_dir = str(tmp_path / "batch")
    plans.archive_exports(
        spark, write_exports(tmp_path / "landing", exports), batch_dir
    )
    plans.stage_exports(spark, batch_dir, batch_dir)
    staged_tables = open_folder(spark, batch_dir)
    assert rows_of(staged_tables["unread_files"]) == [("c.csv", "empty")]
    assert sorted_rows(staged_tables["staged_rejects"]) == [
        ("a.csv", 4, "bad_date", invalid_lines[0]),
        ("a.csv", 5, "bad_amount", invalid_lines[1]),
        ("b.csv", 1, "no_header", "Not an export"),
    ]

    tables = plans.load_staged(spark, batch_dir, warehouse_dir)
    rejected_costs = sorted_rows(tables["rejected_costs"], "cost", "reason")
    assert rejected_costs == [(7, "bad_date"), (8, "bad_amount")]
    assert rows_of(
        plans.restate_invoices(spark, batch_dir, warehouse_dir), "added_cost"
    ) == [(9,)]
