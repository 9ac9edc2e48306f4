from contextlib import contextmanager
from hashlib import sha512
from pathlib import Path

import pytest

from spendlake import plans
from spendlake.plain_sql import load_statement
from spendlake.plans.summaries import get_loaded_facts_with_names
from spendlake.runtime.scratch import get_checkpoint_folder
from spendlake.schemas import STAR_TABLES
from spendlake.sources import open_folder
from tests.support.awkward import make_edge_case_exports
from tests.support.compare import assert_matches_sql, rows_of, sorted_rows
from tests.support.stops import stopped_after_writing
from tests.support.tables import (
    make_charge,
    make_export,
    make_export_line,
    write_exports,
)

CREDIT = make_export_line("-1", credit_type="Promo")

# Synthetic exports, including one deliberately malformed line and one invalid file.
EXPORTS = {
    "a.csv": make_export(
        make_export_line("20"),
        CREDIT,
        make_export_line("3", sku_id="late", sku_name=""),
    ),
    "b.csv": make_export(
        make_export_line("20", project_name="Renamed"),
        CREDIT,
        make_export_line("4", sku_id="late", sku_name='"Late, named"'),
        make_export_line("9", cost_type="Tax"),
        "cut,off",
    ),
    "c.csv": ["Not an export"],
}


@pytest.fixture
def landing(tmp_path):
    return write_exports(tmp_path / "landing", EXPORTS)


@contextmanager
def small_results(spark):
    """Temporarily cap the driver result size so that collecting or broadcasting over 1 MB fails."""
    conf = spark.sparkContext._conf
    key = "spark.driver.maxResultSize"
    original_value = conf.get(key, "1g")
    conf.set(key, "1m")
    try:
        yield
    finally:
        conf.set(key, original_value)


def collect_star_tables(tables):
    return {table: sorted_rows(tables[table]) for table in STAR_TABLES}


def test_full_refresh_accounts_for_every_file_and_charge(spark, landing, warehouse_dir):
    checkpoints_before = set(Path(get_checkpoint_folder(spark)).iterdir())
    tables = plans.full_refresh(spark, landing, warehouse_dir)
    assert set(Path(get_checkpoint_folder(spark)).iterdir()) == checkpoints_before
    assert sorted_rows(
        tables["cost_facts"], "cost_id", "file_name", "line_no", "cost"
    ) == [
        (1, "a.csv", 4, 20),
        (2, "a.csv", 5, -1),
        (4, "b.csv", 4, 20),
        (6, "b.csv", 6, 4),
    ]
    assert rows_of(tables["projects"]) == [("p", "P", "org", "a.csv")]
    assert sorted_rows(tables["skus"]) == [
        ("k", "K", "a.csv"),
        ("late", "Late named", "b.csv"),
    ]
    assert rows_of(tables["rejected_costs"], "line_no", "reason") == [
        (6, "unknown_sku_id")
    ]
    assert sorted_rows(tables["rejected_lines"]) == [
        ("b.csv", 8, "malformed", "cut,off"),
        ("c.csv", 1, "no_header", "Not an export"),
    ]
    assert sorted_rows(tables["loaded_files"]) == [
        ("a.csv", "loaded", 3, 1, 6, 2),
        ("b.csv", "loaded", 3, 0, None, 2),
        ("c.csv", "no_header", 0, 0, None, 0),
    ]


def test_full_refresh_is_atomic_and_idempotent(spark, landing, warehouse_dir):
    expected = collect_star_tables(plans.full_refresh(spark, landing, warehouse_dir))
    with stopped_after_writing("projects"):
        plans.full_refresh(spark, landing, warehouse_dir)
    assert collect_star_tables(open_folder(spark, warehouse_dir)) == expected
    assert (
        collect_star_tables(plans.full_refresh(spark, landing, warehouse_dir))
        == expected
    )


def test_full_refresh_matches_reference_sql_on_edge_cases(
    spark, tmp_path, warehouse_dir, awkward_dir, large_plans
):
    landing = write_exports(tmp_path / "landing", make_edge_case_exports())
    tables = plans.full_refresh(spark, landing, warehouse_dir)
    assert_matches_sql(
        get_loaded_facts_with_names(tables),
        load_statement("refreshed_facts"),
        awkward_dir,
    )


def test_empty_landing_folder_produces_empty_star_tables(
    spark, tmp_path, warehouse_dir
):
    tables = plans.full_refresh(
        spark, write_exports(tmp_path / "landing", {}), warehouse_dir
    )
    assert collect_star_tables(tables) == dict.fromkeys(STAR_TABLES, [])


def test_incremental_load_ingests_each_file_once(
    spark, landing, warehouse_dir, data_set
):
    source = data_set(cost_facts=[make_charge(-7, credit_type="Promo", cost_id=100)])
    plans.adopt_star(spark, source, warehouse_dir)
    first_load = plans.incremental_load(spark, landing, warehouse_dir)
    assert (
        plans.incremental_load(spark, landing, warehouse_dir).locations
        == first_load.locations
    )

    write_exports(
        Path(landing), {"0-late.csv": make_export(make_export_line("5"), CREDIT)}
    )
    facts_df = plans.incremental_load(spark, landing, warehouse_dir)["cost_facts"]
    assert sorted_rows(facts_df, "cost_id", "file_name", "cost") == [
        (100, None, -7),
        (101, "a.csv", 20),
        (104, "b.csv", 20),
        (106, "b.csv", 4),
        (107, "0-late.csv", 5),
    ]


def test_commits_validate_foreign_keys_without_broadcasting_existing_ids(
    spark, tmp_path, warehouse_dir, data_set, both_plans
):
    # Synthetic data: 2.5 MB of ids, and a second file with project ids but no project names.
    ids = [sha512(b"%d" % i).hexdigest() for i in range(20_000)]
    named_ids = (ids[1], "new")
    unnamed_ids = (ids[2], "new", "stray")
    exports = {
        "a.csv": make_export(
            *(make_export_line(project_id=project_id) for project_id in named_ids)
        ),
        "b.csv": make_export(
            *(
                make_export_line(project_id=project_id, project_name="")
                for project_id in unnamed_ids
            )
        ),
    }
    plans.adopt_star(
        spark,
        data_set(projects=[(project_id, "Old", "org") for project_id in ids]),
        warehouse_dir,
    )
    landing = write_exports(tmp_path / "landing", exports)
    with small_results(spark):
        tables = plans.incremental_load(
            spark, landing, warehouse_dir, files_per_commit=1
        )

    facts = sorted_rows(tables["cost_facts"], "cost_id", "project_id")
    assert facts == [(1, ids[1]), (2, "new"), (3, ids[2]), (4, "new")]
    rejected_costs = rows_of(tables["rejected_costs"], "project_id", "reason")
    assert rejected_costs == [("stray", "unknown_project_id")]
    expected_projects = [
        ("new", "P", "org", "a.csv"),
        *((project_id, "Old", "org", None) for project_id in ids),
    ]
    assert sorted_rows(tables["projects"]) == sorted(expected_projects)


def test_refresh_and_report_end_to_end(spark, landing, tmp_path):
    plans.refresh_and_report(spark, landing, str(tmp_path / "out"))
    assert len(list((tmp_path / "out/reports").iterdir())) == 15
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/reports/cost_by_service")) == [
        (43, "S")
    ]
