from datetime import date

import pytest

from spendlake import plans
from spendlake.sources import open_folder
from tests.support.compare import rows_of, sorted_rows
from tests.support.stops import stopped_after_writing
from tests.support.tables import make_charge, make_staged_charge


@pytest.fixture
def correction(spark, data_set, warehouse_dir):
    """Seed the warehouse with project p's January invoice and stage two restated versions of it."""
    source = data_set(
        cost_facts=[
            make_charge(1, "2023-12-31"),
            make_charge(2, project_id="other"),
            make_charge(3),
            make_charge(4),
        ],
        staged_costs=[
            make_staged_charge("a", 1, 50, landed_at="2024-03-01"),
            make_staged_charge("a", 2, 50, landed_at="2024-03-01"),
            make_staged_charge("b", 1, 99, landed_at="2024-02-01"),
        ],
    )
    plans.adopt_star(spark, source, warehouse_dir)
    return source


def read_stored_costs(spark, warehouse_dir):
    return sorted_rows(
        open_folder(spark, warehouse_dir)["cost_facts"], "cost_id", "cost"
    )


def test_latest_file_replaces_only_its_invoice_on_every_run(
    spark, correction, warehouse_dir
):
    def get_december_partitions():
        folders = open_folder(spark, warehouse_dir).locations["cost_facts"]
        return [folder for folder in folders if folder.endswith("2023-12-01")]

    summary_df = plans.restate_invoices(spark, correction, warehouse_dir)
    assert rows_of(summary_df.drop("invoice_date")) == [("p", "a", 2, 7, 2, 100)]
    assert read_stored_costs(spark, warehouse_dir) == [(1, 1), (2, 2), (5, 50), (6, 50)]
    (december_partition,) = get_december_partitions()

    plans.restate_invoices(spark, correction, warehouse_dir)
    assert read_stored_costs(spark, warehouse_dir) == [(1, 1), (2, 2), (8, 50), (9, 50)]
    assert get_december_partitions() == [december_partition]


def test_upsert_handles_min_and_max_sentinel_dates(spark, data_set):
    sentinel_dates = [date.min, date.max]
    source = data_set(
        cost_facts=[make_charge(1, day) for day in sentinel_dates],
        staged_costs=[
            make_staged_charge(str(day), 1, 2, invoice_date=day)
            for day in sentinel_dates
        ],
    )
    summary_df = plans.restated_invoice_upsert(spark, source)
    assert sorted_rows(summary_df, "invoice_date", "removed_cost") == [
        (day, 1) for day in sentinel_dates
    ]


def test_interrupted_restatement_leaves_facts_unchanged(
    spark, correction, warehouse_dir
):
    with stopped_after_writing("cost_facts"):
        plans.restate_invoices(spark, correction, warehouse_dir)
    assert read_stored_costs(spark, warehouse_dir) == [(1, 1), (2, 2), (3, 3), (4, 4)]
