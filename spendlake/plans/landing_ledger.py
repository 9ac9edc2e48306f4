"""Ingest charges from landed exports as-is and record every file in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import or_zero, total
from spendlake.plans.file_groups import FILES_PER_COMMIT, iter_file_range_filters
from spendlake.plans.staging import parse_for_staging
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize, staging_area
from spendlake.sources import Warehouse
from spendlake.sources.export_format import is_valid_charge
from spendlake.sources.landing import list_exports, read_listed_exports
from spendlake.sources.warehouse import Change


def land_exports(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Append the valid charges of every new file to `landed_charges` and summarize all files.

    Ids are not validated and rows are not deduplicated. Rejected rows go to `landed_rejects` with
    a reason. Reruns are idempotent. Returns each file's path, line_count, stored_rows, total_cost
    and status: loaded, empty, unreadable, temporary, no_header or bad_file_date.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    land_new_files(warehouse, list_exports(spark, landing_dir), landing_dir)
    tables = warehouse.tables()
    agg_exprs = F.count("*").alias("stored_rows"), total("cost").alias("total_cost")
    return (
        tables["landed_files"]
        .join(
            tables["landed_charges"].groupBy("file_name").agg(*agg_exprs),
            "file_name",
            "left",
        )
        .fillna(0, ["stored_rows"])
        .withColumn("total_cost", or_zero("total_cost"))
        .withColumnRenamed("file_name", "path")
    )


def land_new_files(
    warehouse: Warehouse,
    listing: DataFrame,
    landing_dir: str,
    max_bytes: int | None = None,
) -> None:
    """Ingest listed files not yet in the ledger. A file's rows and entry commit atomically."""
    processed_files = warehouse.tables()["landed_files"].select("file_name")
    with staging_area(warehouse.spark):
        new_files = materialize(listing.join(processed_files, "file_name", "left_anti"))
        for batch_filter in iter_file_range_filters(
            new_files, FILES_PER_COMMIT, max_bytes
        ):
            with warehouse.change() as change:
                _store_lines(
                    change,
                    read_listed_exports(new_files.filter(batch_filter), landing_dir),
                )


def _store_lines(change: Change, lines: DataFrame) -> None:
    parsed = parse_for_staging(lines)
    file_status = F.col("file_status")
    ledger_status = (
        F.when(file_status == "ok", "loaded")
        .when(file_status.isin("no_invoice_date", "bad_invoice_date"), "bad_file_date")
        .otherwise(file_status)
    )
    ledger_entries = parsed.groupBy("file_name", ledger_status.alias("status")).agg(
        F.max("line_no").alias("line_count")
    )
    run_concurrently(
        change.spark,
        [
            lambda: change.append("landed_charges", parsed.filter(is_valid_charge())),
            lambda: change.append(
                "landed_rejects", parsed.filter(F.isnotnull("reason"))
            ),
            lambda: change.append("landed_files", ledger_entries),
        ],
    )
