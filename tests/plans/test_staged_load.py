import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spendlake import plans
from spendlake.schemas import STAGED_TABLES, STAR_TABLES
from spendlake.sources import open_folder, working_copy
from tests.support.compare import rows_of, sorted_rows
from tests.support.stops import stopped_after_writing
from tests.support.tables import make_staged_charge

WRITTEN_TABLES = (*STAR_TABLES, "loaded_files", "rejected_costs", "rejected_dimensions")


def collect_written_tables(tables):
    return {table: sorted_rows(tables[table]) for table in WRITTEN_TABLES}


def create_warehouse_copy(spark, data_dir):
    return working_copy(spark, data_dir).root


@pytest.fixture(scope="module")
def uninterrupted(spark, awkward_dir):
    return collect_written_tables(
        plans.load_staged(spark, awkward_dir, create_warehouse_copy(spark, awkward_dir))
    )


@pytest.mark.parametrize("last_written", ["projects", "cost_facts", "loaded_files"])
def test_resumed_load_matches_uninterrupted_load(
    spark, awkward_dir, uninterrupted, last_written
):
    warehouse_dir = create_warehouse_copy(spark, awkward_dir)
    with stopped_after_writing(last_written, times=2):
        plans.load_staged(spark, awkward_dir, warehouse_dir, files_per_commit=9)
    partial_load = open_folder(spark, warehouse_dir)
    assert partial_load["loaded_files"].count() == 9

    resumed_load = plans.load_staged(
        spark, awkward_dir, warehouse_dir, files_per_commit=9
    )
    assert collect_written_tables(resumed_load) == uninterrupted
    assert set(partial_load.locations["cost_facts"]) < set(
        resumed_load.locations["cost_facts"]
    )
    assert (
        plans.load_staged(spark, awkward_dir, warehouse_dir).locations
        == resumed_load.locations
    )


def test_load_recovers_from_task_failures_while_reading_charges(
    spark, awkward_dir, uninterrupted
):
    @F.udf("boolean")
    def fail_first_attempt(line_no):
        if line_no > 500 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")
        return True

    source = open_folder(spark, awkward_dir)
    flaky_tables = {table: source[table] for table in STAGED_TABLES}
    flaky_tables["staged_costs"] = flaky_tables["staged_costs"].filter(
        fail_first_attempt("line_no")
    )
    assert (
        collect_written_tables(
            plans.load_staged(
                spark, flaky_tables, create_warehouse_copy(spark, awkward_dir)
            )
        )
        == uninterrupted
    )


def test_skips_already_loaded_file_between_new_files(spark, data_set):
    warehouse_dir = create_warehouse_copy(spark, data_set())
    plans.load_staged(
        spark, data_set(staged_costs=[make_staged_charge("b", 1)]), warehouse_dir
    )
    tables = plans.load_staged(
        spark,
        data_set(staged_costs=[make_staged_charge(f, 1) for f in "abc"]),
        warehouse_dir,
    )
    facts = sorted_rows(tables["cost_facts"], "cost_id", "file_name")
    assert facts == [(1, "b"), (2, "a"), (3, "c")]


def test_dry_run_merge_detects_already_loaded_files(spark, data_set):
    batch_dir = data_set(staged_costs=[make_staged_charge("a", 1)])
    warehouse_dir = create_warehouse_copy(spark, batch_dir)
    plans.load_staged(spark, batch_dir, warehouse_dir)
    assert ("cost_facts", 1, 0, 1, 0, 1) in rows_of(
        plans.staged_batch_merge(spark, batch_dir, warehouse_dir)
    )


def test_rejected_file_populates_dimensions_without_affecting_deduplication(
    spark, data_set
):
    credit = {"credit_type": "Promo", "sku_id": "new"}
    source = data_set(
        staged_skus=[("a", "new", "New"), ("a", "nameless", None)],
        staged_costs=[
            make_staged_charge("a", 1, **credit),
            make_staged_charge("a", 2, None),
            make_staged_charge("b", 1, **credit),
        ],
    )
    tables = plans.load_staged(
        spark, source, create_warehouse_copy(spark, source), whole_files=True
    )
    assert rows_of(tables["cost_facts"], "file_name", "sku_id") == [("b", "new")]
    assert sorted_rows(tables["loaded_files"]) == [
        ("a", "refused", 2, 1, 2, 0),
        ("b", "loaded", 1, 0, None, 1),
    ]
    rejected_costs = sorted_rows(tables["rejected_costs"], "line_no", "reason")
    assert rejected_costs == [(1, "file_refused"), (2, "missing_unrounded_cost")]
    rejected_dimensions = rows_of(tables["rejected_dimensions"], "entity_id", "reason")
    assert rejected_dimensions == [("nameless", "missing_value")]


def test_rejects_zero_files_per_commit(spark, data_set, warehouse_dir):
    with pytest.raises(ValueError, match="files_per_commit"):
        plans.load_staged(spark, data_set(), warehouse_dir, files_per_commit=0)
