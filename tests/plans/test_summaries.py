from datetime import date

from spendlake import plans
from spendlake.plans import summaries
from spendlake.sources import open_folder
from tests.support.compare import sorted_rows
from tests.support.tables import (
    make_charge,
    make_export,
    make_export_line,
    write_exports,
)


def test_summaries_distinguish_existing_from_newly_loaded_charges(
    spark, tmp_path, warehouse_dir, data_set
):
    exports = {
        "a.csv": make_export(make_export_line("2"), make_export_line("3.005")),
        "b.csv": make_export(make_export_line("4"), invoice_date="2024-01-15"),
        "c.csv": make_export(),
    }
    landing = write_exports(tmp_path / "landing", exports)
    plans.adopt_star(spark, data_set(cost_facts=[make_charge("0.99")]), warehouse_dir)
    plans.incremental_load(spark, landing, warehouse_dir, files_per_commit=2)
    plans.land_exports(spark, landing, warehouse_dir)
    tables = open_folder(spark, warehouse_dir)
    mid_month = date(2024, 1, 15)
    month_end = date(2024, 1, 31)
    assert sorted_rows(summaries.summarize_growth_by_invoice(tables)) == [
        (mid_month, 0, 1, 4),
        (month_end, 1, 2, 6),
    ]
    assert sorted_rows(summaries.build_monthly_statement(tables)) == [
        ("P", "S", date(2024, 1, 1), 10)
    ]
    landed_files = sorted_rows(
        summaries.summarize_landed_files(tables),
        "file_name",
        "invoice_date",
        "stored_rows",
    )
    assert landed_files == [("a.csv", month_end, 2), ("b.csv", mid_month, 1)]
