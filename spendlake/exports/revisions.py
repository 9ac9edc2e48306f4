"""Change detection between successive exports of the same invoice."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import or_zero
from spendlake.functions.predicates import evaluate_once
from spendlake.operators.groups import with_group_aggregates
from spendlake.operators.joins import lookup
from spendlake.operators.ordered import with_previous
from spendlake.runtime.scratch import materialize
from spendlake.schemas import CHARGE_COLUMNS, DIMENSIONS
from spendlake.sources import Source, open_tables
from spendlake.sources.export_format import (
    is_charge_candidate,
    is_valid_charge,
    is_dimension_source,
    parse_lines,
    with_file_properties,
)

_INVOICE_KEY = ["account_id", "invoice_date"]
_ARRIVAL_ORDER = ["landed_at", "file_name"]
_DIMENSION_ATTRIBUTES = [
    attribute for dimension in DIMENSIONS for attribute in dimension.attributes
]


def export_revision_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each re-export of an account's invoice with the version that landed before it.

    added_charges and removed_charges count valid charges found only in the later or only in the
    earlier file, ignoring line order and quoting. differing_lines counts all unmatched lines that
    affect a load, including name-only changes and unparseable lines. If there are none, the verdict
    is `copy` and the file can be discarded. A regular load would append a `correction` rather than
    apply it. kept_file is the latest file to land, which takes precedence in a restatement.
    """
    lines = with_file_properties(open_tables(spark, source)["export_lines"])
    revisions = _find_revisions(lines)

    def build_side(file_col: str, sign: int) -> Column:
        revision = F.col("file_name").alias("revision")
        return F.struct(
            revision, F.col(file_col).alias("file_name"), F.lit(sign).alias("sign")
        )

    # Each line counts as +1 in its own file's diff and -1 in the next file's diff.
    both_sides = F.inline(
        F.array(build_side("file_name", 1), build_side("previous_file", -1))
    )
    sides = revisions.select(F.col("account_id").alias("account"), both_sides)
    relevant_lines = (
        parse_lines(
            lookup(lines, sides, ["file_name"], "left_semi", spread_by=["line_no"])
        )
        .withColumn(
            "matters", evaluate_once(is_charge_candidate() | is_dimension_source())
        )
        .filter("matters")
    )
    # A line with a null account_id may belong to any account in its file.
    sides = sides.withColumn("account_id", F.explode(F.array("account", F.lit(None))))
    malformed_text = F.when(F.isnotnull("fault"), F.col("line_text"))
    count_delta = F.col("surplus")
    changes = (
        lookup(
            relevant_lines,
            sides,
            ["account_id", "file_name"],
            spread_by=["line_no"],
            null_safe=True,
        )
        .withColumn("is_sound", is_valid_charge())
        .groupBy(
            "account",
            "revision",
            *CHARGE_COLUMNS,
            *_DIMENSION_ATTRIBUTES,
            "is_sound",
            malformed_text
        )
        .agg(F.sum("sign").alias("surplus"))
        .filter(count_delta != 0)
        .groupBy("account", "revision", *CHARGE_COLUMNS)
        .agg(
            F.sum(F.when(F.col("is_sound"), count_delta)).alias("surplus"),
            F.sum(F.abs(count_delta)).alias("lines"),
        )
        .groupBy(
            F.col("account").alias("account_id"), F.col("revision").alias("file_name")
        )
        .agg(
            F.sum(F.when(count_delta > 0, count_delta)).alias("added_charges"),
            F.sum(F.when(count_delta < 0, -count_delta)).alias("removed_charges"),
            F.sum(count_delta * F.col("cost")).alias("cost_change"),
            F.sum("lines").alias("differing_lines"),
        )
    )
    revision_type = F.when(F.col("differing_lines") == 0, "copy").otherwise(
        "correction"
    )
    return (
        revisions.join(changes, ["account_id", "file_name"], "left")
        .fillna(0, ["added_charges", "removed_charges", "differing_lines"])
        .withColumns({"cost_change": or_zero("cost_change"), "verdict": revision_type})
    )


def _find_revisions(lines: DataFrame) -> DataFrame:
    """Find loadable re-exports of an invoice, each with the previous and latest file names."""
    invoice_files = materialize(
        parse_lines(lines)
        .filter((F.col("file_status") == "ok") & F.isnotnull("account_id"))
        .groupBy(*_INVOICE_KEY, "file_name")
        .agg(F.max("landed_at").alias("landed_at"))
    )
    latest_file_agg = {"kept_file": F.max_by("file_name", F.struct(*_ARRIVAL_ORDER))}
    versions = with_group_aggregates(invoice_files, _INVOICE_KEY, latest_file_agg)
    previous_file = F.col("previous.file_name").alias("previous_file")
    return materialize(
        with_previous(versions, _INVOICE_KEY, _ARRIVAL_ORDER, ["file_name"])
        .filter(F.isnotnull("previous"))
        .select(*_INVOICE_KEY, "file_name", previous_file, "kept_file")
    )
