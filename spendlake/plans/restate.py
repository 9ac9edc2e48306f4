"""Apply invoice corrections, which a regular load would drop as key conflicts or double-count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import or_zero, total
from spendlake.functions.months import invoiced_between
from spendlake.functions.predicates import is_complete
from spendlake.operators.joins import lookup
from spendlake.operators.periods import collect_invoice_months
from spendlake.plans.cost_ids import reserve_ids
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize
from spendlake.sources import Source, Warehouse, open_tables

# A correction replaces a whole slice: one project's charges on one invoice.
_SLICE_KEYS = ["project_id", "invoice_date"]
_VERSION_KEYS = [*_SLICE_KEYS, "file_name"]


def restate_invoices(
    spark: SparkSession, source: Source, warehouse_dir: str
) -> DataFrame:
    """Replace the charges for each project and invoice date with those from the latest staged file.

    Staged rows missing a project or a required value are ignored; no other validation applies.
    All slices are replaced in one commit, and only the affected month partitions are rewritten.
    An adopted star schema that is not partitioned by month is fully rewritten, once. Returns the
    removed and added totals per slice, which are also appended to `restatements`.
    """
    staged = open_tables(spark, source)["staged_costs"]
    valid_charges = staged.filter(F.isnotnull("project_id") & is_complete())
    with Warehouse(spark, warehouse_dir).change() as change:
        latest_versions, reserved_ids = run_concurrently(
            spark,
            [
                lambda: materialize(_get_latest_versions(valid_charges)),
                lambda: reserve_ids(change, valid_charges),
            ],
        )
        months = collect_invoice_months(latest_versions)
        existing_facts = change.take_out("cost_facts", months)
        in_range = (
            invoiced_between(min(months), max(months)) if months else F.lit(False)
        )
        facts_in_range = existing_facts.filter(in_range)
        slices = latest_versions.select(_SLICE_KEYS)
        unmatched_facts = lookup(
            facts_in_range, slices, _SLICE_KEYS, "left_anti", spread_by=["cost_id"]
        )
        retained_facts = existing_facts.filter(~in_range).unionByName(unmatched_facts)
        replacements = lookup(
            valid_charges,
            latest_versions.select(_VERSION_KEYS),
            _VERSION_KEYS,
            spread_by=["line_no"],
        )
        summary, *_ = run_concurrently(
            spark,
            [
                lambda: change.append(
                    "restatements",
                    _with_removed_totals(latest_versions, facts_in_range),
                ),
                lambda: change.append("cost_facts", retained_facts),
                lambda: change.append("cost_facts", reserved_ids.number(replacements)),
            ],
        )
    return summary


def _get_latest_versions(charges: DataFrame) -> DataFrame:
    """Return each slice's latest file (by landed_at, then name) with its row count and cost."""
    versions = charges.groupBy(_VERSION_KEYS).agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("added_rows"),
        total("cost").alias("added_cost"),
    )
    latest = F.max(F.struct("landed_at", "file_name", "added_rows", "added_cost"))
    return (
        versions.groupBy(_SLICE_KEYS)
        .agg(latest.alias("latest"))
        .select(*_SLICE_KEYS, "latest.*")
    )


def _with_removed_totals(slices: DataFrame, existing_facts: DataFrame) -> DataFrame:
    removed_totals = existing_facts.groupBy(_SLICE_KEYS).agg(
        F.count("*").alias("removed_rows"), total("cost").alias("removed_cost")
    )
    return (
        slices.join(removed_totals, _SLICE_KEYS, "left")
        .fillna(0, ["removed_rows"])
        .withColumn("removed_cost", or_zero("removed_cost"))
    )
