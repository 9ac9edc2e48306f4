from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from spendlake import plans, reports
from spendlake.runtime import files
from spendlake.sources import Warehouse, open_folder
from spendlake.sources.warehouse import Change
from tests.support.compare import rows_of, sorted_rows
from tests.support.tables import make_charge, make_staged_charge


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))


def add_service(change, service_id):
    query = "SELECT :id AS service_id, 'Name' AS service_name, NULL AS source_file"
    change.append("services", change.spark.sql(query, {"id": service_id}))


def reload_tables(warehouse):
    return Warehouse(warehouse.spark, warehouse.root).tables()


def collect_service_ids(tables):
    return [
        service_id for (service_id,) in sorted_rows(tables["services"], "service_id")
    ]


def test_readers_see_changes_only_after_commit(warehouse):
    initial_snapshot = warehouse.tables()
    with warehouse.change() as change:
        add_service(change, "a")
        assert collect_service_ids(change.tables()) == ["a"]
        assert collect_service_ids(reload_tables(warehouse)) == []
    assert collect_service_ids(reload_tables(warehouse)) == ["a"]
    assert collect_service_ids(initial_snapshot) == []


def test_failed_change_rolls_back_and_deletes_data_files(warehouse, tmp_path):
    with pytest.raises(InterruptedError), warehouse.change() as change:
        add_service(change, "a")
        raise InterruptedError
    assert (
        collect_service_ids(warehouse.tables())
        == collect_service_ids(reload_tables(warehouse))
        == []
    )
    assert not list(tmp_path.rglob("*.parquet"))


def test_second_concurrent_writer_to_commit_fails(spark, warehouse):
    with pytest.raises(
        RuntimeError, match="Another job"
    ), warehouse.change() as slow_change:
        add_service(slow_change, "slow")
        with Warehouse(spark, warehouse.root).change() as fast_change:
            add_service(fast_change, "fast")
    assert collect_service_ids(reload_tables(warehouse)) == ["fast"]
    assert plans.unused_folders(spark, warehouse.root) == []


def test_change_based_on_stale_snapshot_fails(spark, warehouse):
    with Warehouse(spark, warehouse.root).change() as other_change:
        add_service(other_change, "a")
    with pytest.raises(
        RuntimeError, match="Another job"
    ), warehouse.change() as stale_change:
        add_service(stale_change, "a")


def test_adopted_partitioned_fact_table_supports_appends(spark, warehouse, data_set):
    star_dir = data_set(staged_costs=[make_staged_charge("a", 1, 5)])
    facts_df = open_folder(spark, data_set(cost_facts=[make_charge(20)]))["cost_facts"]
    facts_df.write.parquet(
        f"{star_dir}/cost_facts.parquet", "overwrite", partitionBy="invoice_date"
    )
    plans.adopt_star(spark, star_dir, warehouse.root)
    tables = plans.load_staged(spark, star_dir, warehouse.root)
    assert rows_of(reports.monthly_cost(spark, tables), "monthly_cost") == [(25,)]


def test_adopt_star_rejects_folder_with_missing_tables(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="projects is missing"):
        plans.adopt_star(spark, str(tmp_path / "nowhere"), warehouse.root)


def test_uncommitted_files_are_ignored_and_reported_as_unused(spark, warehouse):
    add_service(Change(warehouse), "killed")
    with warehouse.change() as change:
        add_service(change, "a")
    assert collect_service_ids(warehouse.tables()) == ["a"]
    (orphan_dir,) = plans.unused_folders(spark, warehouse.root)
    assert rows_of(spark.read.parquet(orphan_dir), "service_id") == [("killed",)]


def test_compaction_copies_adopted_data_and_preserves_rows_and_source_files(
    spark, warehouse, data_set
):
    star_dir = data_set(cost_facts=[make_charge(20), make_charge(30, "2024-02-29")])
    original_contents = {path: path.read_bytes() for path in Path(star_dir).iterdir()}
    plans.adopt_star(spark, star_dir, warehouse.root)
    with pytest.raises(ValueError, match="already holds"):
        plans.adopt_star(spark, star_dir, warehouse.root)

    facts_df = plans.compact_warehouse(spark, warehouse.root)["cost_facts"]
    assert sorted_rows(facts_df) == sorted_rows(
        open_folder(spark, star_dir)["cost_facts"]
    )
    partitions = sorted(Path(file).parent.name for file in facts_df.inputFiles())
    assert partitions == ["invoice_month=2024-01-01", "invoice_month=2024-02-01"]
    assert rows_of(reports.cost_by_project(spark, warehouse.root)) == [(50, "P")]
    assert {
        path: path.read_bytes() for path in Path(star_dir).iterdir()
    } == original_contents


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    barrier = Barrier(6, timeout=30)

    def publish(path, text):
        barrier.wait()
        files.publish_text(spark, str(path), text)
        return text

    with ThreadPoolExecutor(6) as pool:
        for path in (tmp_path / f"{trial}.json" for trial in range(20)):
            futures = [pool.submit(publish, path, text) for text in "abcdef"]
            assert [
                future.result() for future in futures if not future.exception()
            ] == [path.read_text()]


def test_january_report_prunes_later_partitions(spark, warehouse, data_set):
    cost_by_date = {"2023-12-31": 10, "2024-01-31": 30, "2024-05-31": 99}
    charges = [
        make_staged_charge("a", cost, cost, invoice_date=day)
        for day, cost in cost_by_date.items()
    ]
    dimensions = {
        "staged_projects": [("a", "p", "P", "o")],
        "staged_services": [("a", "s", "S")],
    }
    batch_dir = data_set(
        staged_costs=charges, staged_skus=[("a", "k", "K")], **dimensions
    )
    plans.load_staged(spark, batch_dir, warehouse.root)
    report_df = reports.project_percent_change(spark, warehouse.root)
    assert rows_of(report_df, "percent_change") == [(200,)]
    months = sorted(
        Path(file).parent.name[-10:] for file in report_df.inputFiles() if "=" in file
    )
    assert months == ["2023-12-01", "2024-01-01"]
