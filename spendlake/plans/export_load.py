"""Loading the landing folder of billing exports into the star.

Nothing that is wrong with the data stops a load. Files that are empty, cannot be unpacked or lack a
header or a valid invoice date, and lines that cannot be read, go to `rejected_lines`; charges with
an unknown id go to `rejected_costs`; and `loaded_files` tells what became of each file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.plans.cost_ids import reset_ids
from spendlake.plans.file_groups import FILES_PER_COMMIT, iter_file_range_filters
from spendlake.plans.merge import Batch, merge_batch
from spendlake.plans.staging import parse_for_staging
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize, staging_area
from spendlake.schemas import CHARGE_COLUMNS, DIMENSIONS, LINEAGE_COLUMNS, STAR_TABLES
from spendlake.sources import Tables, Warehouse
from spendlake.sources.export_format import is_valid_charge, is_dimension_source
from spendlake.sources.landing import list_exports, read_exports, read_listed_exports
from spendlake.sources.warehouse import Change

# Tables truncated by a full refresh: the star schema and its audit tables.
_REBUILT_TABLES = (
    *STAR_TABLES,
    "loaded_files",
    "rejected_lines",
    "rejected_costs",
    "rejected_dimensions",
    "restatements",
    "withdrawn_files",
)


def full_refresh(spark: SparkSession, landing_dir: str, warehouse_dir: str) -> Tables:
    """Rebuild the star schema from all exports in `landing_dir` and return the committed tables.

    Readers see the previous version until the rebuild commits. The job is idempotent: a rerun, even
    after an interruption, produces the same rows with the same cost ids.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.change() as change:
        for table in _REBUILT_TABLES:
            change.clear(table)
        reset_ids(change)
        _load_lines(change, read_exports(spark, landing_dir))
    return warehouse.tables()


def incremental_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    files_per_commit: int = FILES_PER_COMMIT,
) -> Tables:
    """Load exports not yet recorded in `loaded_files` and return the committed tables.

    Files are tracked by name regardless of status, so a corrected export needs a new name. Recorded
    files are not opened. New files are committed in batches, so a failure loses only the batch in
    progress.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with staging_area(spark):
        loaded = warehouse.tables()["loaded_files"].select("file_name")
        new = materialize(
            list_exports(spark, landing_dir).join(loaded, "file_name", "left_anti")
        )
        for batch_filter in iter_file_range_filters(new, files_per_commit):
            with warehouse.change() as change:
                _load_lines(
                    change, read_listed_exports(new.filter(batch_filter), landing_dir)
                )
    return warehouse.tables()


def _load_lines(change: Change, lines: DataFrame) -> None:
    parsed = parse_for_staging(lines)
    status = F.when(F.col("file_status") == "ok", "loaded").otherwise(
        F.col("file_status")
    )
    batch = Batch(
        files=parsed.filter(F.col("line_no") <= 1).select(
            "file_name", status.alias("status")
        ),
        offers=dict.fromkeys(DIMENSIONS, parsed.filter(is_dimension_source())),
        costs=parsed.filter(is_valid_charge()).select(
            *LINEAGE_COLUMNS, *CHARGE_COLUMNS
        ),
    )
    run_concurrently(
        change.spark,
        [
            lambda: merge_batch(change, batch),
            lambda: change.append(
                "rejected_lines", parsed.filter(F.isnotnull("reason"))
            ),
        ],
    )
