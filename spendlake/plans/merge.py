"""Merge a batch of files into the star schema. All loads share this step.

All files are processed at once, but the result is the same as loading them sequentially in name
order, dimensions before facts. The merge is insert-only: existing rows are never updated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.predicates import first_matching_label
from spendlake.integrity.charge_keys import (
    deduplicate_new_charges,
    find_candidate_duplicates,
)
from spendlake.integrity.members import (
    get_known_ids,
    find_new_members,
    find_missing_ids,
    with_unknown_id_flags,
)
from spendlake.operators.joins import lookup
from spendlake.operators.sizes import is_broadcastable
from spendlake.plans.cost_ids import ORDER_BY_NAME, reserve_ids
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize
from spendlake.schemas import (
    CHARGE_COLUMNS,
    DIMENSIONS,
    DIMENSION_KEYS,
    LINEAGE_COLUMNS,
    REQUIRED_COLUMNS,
    Dimension,
)
from spendlake.sources.warehouse import Change

# Reject reason for otherwise valid charges when their whole file is rejected.
_FILE_REFUSED = "file_refused"


@dataclass(frozen=True)
class Batch:
    """A batch of files to merge into the star schema.

    files: file_name and the status to record: `loaded`, or why the file could not be read.
    offers: per dimension, the candidate rows supplied by each file.
    costs: the charges, each with its file_name, line_no and an optional parse error in `fault`.
    """

    files: DataFrame
    offers: Mapping[Dimension, DataFrame]
    costs: DataFrame


def insert_dimensions(
    change: Change, candidates: Mapping[Dimension, DataFrame]
) -> dict[Dimension, DataFrame]:
    """Insert new projects, services and SKUs, and return all known ids per dimension."""
    snapshot = change.tables()

    def insert_new_members(dimension: Dimension) -> DataFrame:
        existing = snapshot[dimension.table]
        inserted = change.append(
            dimension.table,
            find_new_members(candidates[dimension], existing, dimension),
        )
        return get_known_ids(existing, inserted, dimension)

    known_ids = run_concurrently(
        change.spark, (partial(insert_new_members, d) for d in DIMENSIONS)
    )
    return dict(zip(DIMENSIONS, known_ids, strict=True))


def insert_facts(
    change: Change, charges: DataFrame, file_order: Sequence[str] = ORDER_BY_NAME
) -> DataFrame:
    """Insert the first charge in load order for each new key, and return the inserted facts."""
    candidate_duplicates = find_candidate_duplicates(
        change.tables()["cost_facts"], charges
    )
    charges_with_ids = reserve_ids(change, charges, file_order).number(charges)
    return change.append(
        "cost_facts", deduplicate_new_charges(charges_with_ids, candidate_duplicates)
    )


def merge_batch(change: Change, batch: Batch, *, whole_files: bool = False) -> None:
    """Insert new rows, reject invalid charges with a reason, and record each file in the ledger.

    With `whole_files`, one invalid charge rejects every charge in its file. The file's dimension
    rows are still loaded.
    """
    known_ids, reserved_ids = run_concurrently(
        change.spark,
        [
            lambda: insert_dimensions(change, batch.offers),
            lambda: reserve_ids(change, batch.costs),
        ],
    )
    checked_charges = _with_reject_reason(batch.costs, known_ids)
    if whole_files:
        checked_charges = _reject_whole_files(checked_charges)
    valid_charges = reserved_ids.number(
        checked_charges.filter(F.isnull("reason")).drop("reason")
    )
    candidate_duplicates = find_candidate_duplicates(
        change.tables()["cost_facts"], batch.costs
    )
    facts, rejects = run_concurrently(
        change.spark,
        [
            lambda: change.append(
                "cost_facts",
                deduplicate_new_charges(valid_charges, candidate_duplicates),
            ),
            lambda: change.append(
                "rejected_costs", checked_charges.filter(F.isnotnull("reason"))
            ),
        ],
    )
    ledger_entries = _build_ledger_entries(
        batch.files.join(reserved_ids.files, "file_name", "left"), facts, rejects
    )
    if whole_files:
        status = F.when(F.col("bad_rows") > 0, "refused").otherwise(F.col("status"))
        ledger_entries = ledger_entries.withColumn("status", status)
    change.append("loaded_files", ledger_entries)


def _with_reject_reason(
    costs: DataFrame, known_ids: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add a `reason` column with the first constraint each charge violates, or null if valid."""
    reason = first_matching_label(
        {f"missing_{column}": F.isnull(column) for column in REQUIRED_COLUMNS}
        | {f"unknown_{column}": F.col(f"unknown_{column}") for column in DIMENSION_KEYS}
    )
    if "fault" in costs.columns:
        reason = F.coalesce("fault", reason)
    missing_ids = find_missing_ids(costs, known_ids)
    checked_charges = with_unknown_id_flags(costs, missing_ids).select(
        *LINEAGE_COLUMNS, *CHARGE_COLUMNS, reason.alias("reason")
    )
    # The result is read several times, but broadcast joins are cheaper to rerun than materialize.
    return (
        checked_charges
        if all(map(is_broadcastable, missing_ids.values()))
        else materialize(checked_charges)
    )


def _reject_whole_files(checked_charges: DataFrame) -> DataFrame:
    invalid_files = (
        checked_charges.filter(F.isnotnull("reason")).select("file_name").distinct()
    )
    file_rejections = materialize(
        invalid_files.withColumn("refusal", F.lit(_FILE_REFUSED))
    )
    flagged_charges = lookup(
        checked_charges, file_rejections, ["file_name"], "left", spread_by=["line_no"]
    )
    return flagged_charges.withColumn("reason", F.coalesce("reason", "refusal")).drop(
        "refusal"
    )


def _build_ledger_entries(
    files: DataFrame, facts: DataFrame, rejects: DataFrame
) -> DataFrame:
    reject_stats = (
        rejects.filter(F.col("reason") != _FILE_REFUSED)
        .groupBy("file_name")
        .agg(F.count("*").alias("bad_rows"), F.min("line_no").alias("first_bad_line"))
    )
    loaded_counts = facts.groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
    return (
        files.join(reject_stats, "file_name", "left")
        .join(loaded_counts, "file_name", "left")
        .fillna(0, ["staged_rows", "bad_rows", "loaded_rows"])
    )
