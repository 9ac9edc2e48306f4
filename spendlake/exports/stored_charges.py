"""Reconciliation of the fact table against its source exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.exports.contents import read_parsed_export_lines
from spendlake.functions.money import or_zero, total
from spendlake.functions.predicates import evaluate_once, first_matching_label
from spendlake.operators.joins import join_null_safe
from spendlake.operators.sieve import sifted
from spendlake.runtime.scratch import materialize
from spendlake.schemas import CHARGE_KEY
from spendlake.sources import Source, open_tables
from spendlake.sources.export_format import is_valid_charge

_GROUP_KEY = ["project_id", "invoice_date"]
_COMPARISON_COLUMNS = [*CHARGE_KEY, "usage_amount", "cost", "invoice_date"]


def export_star_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each file's charges with the stored facts by project and invoice date.

    matched_rows counts one-to-one matches of identical charges. The status is no_export if no file
    covers the facts, not_stored if there are no facts, and otherwise equal or different.
    """
    facts = open_tables(spark, source)["cost_facts"]
    exported = materialize(
        read_parsed_export_lines(spark, source)
        .withColumn("is_sound", evaluate_once(is_valid_charge()))
        .filter("is_sound")
        .groupBy("file_name", *_COMPARISON_COLUMNS)
        .agg(F.count("*").alias("lines"), total("cost").alias("lines_cost"))
    )
    # Exports usually cover a small part of the fact table, so prefilter before grouping by charge.
    fact_counts = (
        sifted(facts, exported, F.xxhash64(*_COMPARISON_COLUMNS))
        .groupBy(_COMPARISON_COLUMNS)
        .count()
    )
    export_totals = (
        join_null_safe(exported, fact_counts, _COMPARISON_COLUMNS, "left")
        .groupBy("file_name", *_GROUP_KEY)
        .agg(
            F.sum("lines").alias("export_rows"),
            F.sum(F.least("lines", F.coalesce("count", F.lit(0)))).alias(
                "matched_rows"
            ),
            total("lines_cost").alias("export_cost"),
        )
    )
    stored_totals = facts.groupBy(_GROUP_KEY).agg(
        F.count("*").alias("stored_rows"), total("cost").alias("stored_cost")
    )

    def pack_join_key(df: DataFrame) -> DataFrame:
        """Pack the key columns into a struct to make the join null-safe."""
        return df.withColumn("slice", F.struct(*_GROUP_KEY)).drop(*_GROUP_KEY)

    count_cols = ["export_rows", "stored_rows", "matched_rows"]
    status = first_matching_label(
        {
            "no_export": F.col("export_rows") == 0,
            "not_stored": F.col("stored_rows") == 0,
            "equal": F.col("matched_rows") == F.greatest(*count_cols),
            "different": F.lit(True),
        }
    )
    cost_cols = (or_zero(name).alias(name) for name in ("export_cost", "stored_cost"))
    return (
        pack_join_key(export_totals)
        .join(pack_join_key(stored_totals), "slice", "full")
        .fillna(0, count_cols)
        .select("file_name", "slice.*", status.alias("status"), *count_cols, *cost_cols)
    )
