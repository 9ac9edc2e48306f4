"""Load a staged batch of typed but unvalidated rows into the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.predicates import all_not_null
from spendlake.integrity.members import entity_columns
from spendlake.operators.joins import lookup, union_all
from spendlake.plans.file_groups import FILES_PER_COMMIT, iter_file_range_filters
from spendlake.plans.merge import Batch, merge_batch
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize, materialize_all, staging_area
from spendlake.schemas import DIMENSIONS, STAGED_TABLES
from spendlake.sources import Source, Tables, Warehouse, open_tables
from spendlake.sources.warehouse import Change


def load_staged(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str,
    *,
    files_per_commit: int = FILES_PER_COMMIT,
    whole_files: bool = False,
) -> Tables:
    """Merge the staged files that are not yet in the ledger, and return the updated tables.

    Files are committed with their ledger entries in name order, `files_per_commit` at a time.
    After an interruption, the same call resumes from the first uncommitted file and produces the
    same result as an uninterrupted load, including cost ids.

    With `whole_files`, one invalid charge rejects its entire file, as in a database bulk load.
    """
    tables = open_tables(spark, source)
    staged = {name: tables[name] for name in STAGED_TABLES}
    warehouse = Warehouse(spark, warehouse_dir)
    processed_files = warehouse.tables()["loaded_files"].select("file_name")
    staged_files = union_all(
        df.select("file_name") for df in staged.values()
    ).distinct()
    with staging_area(spark):
        pending_files = materialize(
            staged_files.join(processed_files, "file_name", "left_anti")
        )
        for batch_filter in iter_file_range_filters(pending_files, files_per_commit):
            batch_tables = {
                name: df.filter(batch_filter) for name, df in staged.items()
            }
            with warehouse.change() as change:
                batch_tables = _exclude_files(
                    batch_tables, processed_files.filter(batch_filter)
                )
                _merge_files(
                    change,
                    pending_files.filter(batch_filter),
                    batch_tables,
                    whole_files,
                )
    return warehouse.tables()


def _exclude_files(
    staged: Mapping[str, DataFrame], files: DataFrame
) -> Mapping[str, DataFrame]:
    if files.isEmpty():
        return staged
    files = materialize(files)
    filtered_tables = (
        lookup(df, files, ["file_name"], "left_anti", spread_by=df.columns)
        for df in staged.values()
    )
    return dict(zip(staged, materialize_all(*filtered_tables), strict=True))


def _merge_files(
    change: Change, files: DataFrame, staged: Mapping[str, DataFrame], whole_files: bool
) -> None:
    staged_dimensions = {
        dimension: staged[dimension.staged_table] for dimension in DIMENSIONS
    }
    batch = Batch(
        files.withColumn("status", F.lit("loaded")),
        staged_dimensions,
        staged["staged_costs"],
    )
    dimension_rejects = union_all(
        df.filter(~all_not_null(dimension.columns)).select(
            "file_name",
            F.lit("missing_value").alias("reason"),
            *entity_columns(dimension),
        )
        for dimension, df in staged_dimensions.items()
    )
    run_concurrently(
        change.spark,
        [
            lambda: merge_batch(change, batch, whole_files=whole_files),
            lambda: change.append("rejected_dimensions", dimension_rejects),
        ],
    )
