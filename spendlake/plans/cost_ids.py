"""Allocate cost_id surrogate keys that are unique, never reused and increasing in load order.

Each file gets an id range spanning its line numbers, and a charge's id is the file's offset plus
its line number. Only files need sorting, never charges, and a retried task produces the same ids.
Lines that are not stored leave gaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup
from spendlake.operators.ordered import with_running_sums
from spendlake.operators.sizes import with_known_size
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize
from spendlake.sources.warehouse import Change

# Sort keys for the supported file load orders.
ORDER_BY_NAME = ("file_name",)
ORDER_BY_ARRIVAL = ("landed_at", "file_name")

_LAST_COST_ID = "last_cost_id"


@dataclass(frozen=True)
class IdRanges:
    """Reserved id ranges. `files` has the `file_order` columns, staged_rows and id_offset."""

    files: DataFrame
    file_order: Sequence[str]

    def number(self, charges: DataFrame) -> DataFrame:
        """Add cost_id to any subset of the charges these ranges were reserved for."""
        offsets = self.files.select(*self.file_order, "id_offset")
        return (
            lookup(
                charges, offsets, self.file_order, spread_by=["line_no"], null_safe=True
            )
            .withColumn("cost_id", F.col("id_offset") + F.col("line_no"))
            .drop("id_offset")
        )


def reserve_ids(
    change: Change, charges: DataFrame, file_order: Sequence[str] = ORDER_BY_NAME
) -> IdRanges:
    """Reserve the next id ranges for `charges`, which must be unique by file and line_no."""
    line_no = F.col("line_no")
    file_stats = charges.groupBy(*file_order).agg(
        F.count("*").alias("staged_rows"),
        F.max(line_no).alias("last_line"),
        (F.max(line_no) - F.min(line_no) + 1).alias("ids"),
    )
    files, last_id = run_concurrently(
        change.spark,
        [partial(materialize, file_stats), partial(_get_last_cost_id, change)],
    )
    change.commit.marks[_LAST_COST_ID] = last_id + (
        files.agg(F.sum("ids")).first()[0] or 0
    )
    cumulative_counts = with_running_sums(
        files, [], file_order, {"ids_so_far": F.col("ids")}
    )
    offset = (F.col("ids_so_far") - F.col("last_line") + last_id).alias("id_offset")
    ranges = cumulative_counts.select(*file_order, "staged_rows", offset)
    return IdRanges(with_known_size(ranges), file_order)


def reset_ids(change: Change) -> None:
    """Restart the id sequence at 1 for a full rebuild of the star schema."""
    change.commit.marks[_LAST_COST_ID] = 0


def _get_last_cost_id(change: Change) -> int:
    """Return the cost_id high-water mark. Only an adopted star schema needs a one-time scan."""
    if _LAST_COST_ID in change.commit.marks:
        return change.commit.marks[_LAST_COST_ID]
    return change.tables()["cost_facts"].agg(F.max("cost_id")).first()[0] or 0
