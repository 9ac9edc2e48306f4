"""Export completeness checks: invoice totals, duplicate files and missing months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.exports.contents import read_parsed_export_lines
from spendlake.functions.money import sum_where
from spendlake.functions.months import invoice_month, month_number, month_sequence
from spendlake.functions.predicates import first_matching_label
from spendlake.operators.groups import with_group_aggregates
from spendlake.runtime.scratch import materialize
from spendlake.schemas import TOTAL
from spendlake.sources import Source, open_tables
from spendlake.sources.export_format import (
    ACCOUNT_FEE_TEXT,
    FOOTER_PREFIX,
    TAX_FIELD,
    is_data_line,
    with_file_properties,
)

# Cost type of the footer line that holds the invoice total.
_TOTAL_COST_TYPE = "Total"

# A SHA-256 digest is read as four numbers of 15 hex digits, each of which fits in a bigint.
_DIGEST_PARTS = 4
_PART_DIGITS = 15


def invoice_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each export's stated total with the sum of its charges, taxes, fees and rounding.

    Lines without a parseable cost are excluded from the sums and counted separately; they explain
    most discrepancies.
    """
    text = F.col("line_text")
    is_footer = text.startswith(FOOTER_PREFIX)
    line_type = first_matching_label(
        {
            "empty": ~is_data_line() | (text == ""),
            "unreadable": F.isnull("cost"),
            "total": is_footer & (F.col("cost_type") == _TOTAL_COST_TYPE),
            "rounding": is_footer,
            "fee": text.contains(ACCOUNT_FEE_TEXT),
            "tax": text.contains(TAX_FIELD),
            "charge": F.lit(True),
        }
    )
    lines = read_parsed_export_lines(spark, source).filter(
        F.isnotnull("header_line_no")
    )
    components = {
        f"{kind}_cost": F.col("kind") == kind
        for kind in ("charge", "tax", "fee", "rounding")
    }
    total_line_no = F.when(F.col("kind") == "total", F.col("line_no"))
    file_totals = (
        lines.withColumn("kind", line_type)
        .groupBy("file_name")
        .agg(
            F.max_by("cost", total_line_no).cast(TOTAL).alias("stated_total"),
            *(
                sum_where(condition).alias(name)
                for name, condition in components.items()
            ),
            F.count_if(F.col("kind") == "unreadable").alias("unreadable_lines"),
        )
    )
    difference = (F.col("stated_total") - sum(map(F.col, components))).cast(TOTAL)
    return file_totals.select(
        "file_name",
        "stated_total",
        *components,
        difference.alias("difference"),
        "unreadable_lines",
        difference.eqNullSafe(0).alias("balanced"),
    )


def repeated_export_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find exports that duplicate an earlier file's data lines and would double-count its cost.

    The file whose name sorts first is the original. Each line is hashed with its offset from the
    header, and the digests are XORed per file. This gives an order-sensitive fingerprint for files
    of any size without collecting a whole file in one task.
    """
    lines = with_file_properties(open_tables(spark, source)["export_lines"]).filter(
        is_data_line()
    )
    line_offset = F.col("line_no") - F.col("header_line_no")
    digests = lines.select(
        "file_name",
        F.sha2(F.concat_ws(":", line_offset, "line_text"), 256).alias("digest"),
    )
    digest_parts = {
        f"part_{n}": F.conv(
            F.substring("digest", n * _PART_DIGITS + 1, _PART_DIGITS), 16, 10
        )
        for n in range(_DIGEST_PARTS)
    }
    fingerprints = materialize(
        digests.groupBy("file_name").agg(
            F.count("*").alias("data_lines"),
            *(
                F.bit_xor(part.cast("bigint")).alias(name)
                for name, part in digest_parts.items()
            ),
        )
    )
    return (
        with_group_aggregates(
            fingerprints,
            ["data_lines", *digest_parts],
            {"original_file": F.min("file_name")},
        )
        .filter(F.col("file_name") != F.col("original_file"))
        .select("file_name", "original_file", "data_lines")
    )


def missing_invoice_months(spark: SparkSession, source: Source) -> DataFrame:
    """Find the months missing between each billing account's loadable exports.

    The change reports compare against the nearest earlier invoice, so they would hide these gaps.
    """
    account_months = (
        read_parsed_export_lines(spark, source)
        .filter((F.col("file_status") == "ok") & F.isnotnull("account_id"))
        .select("account_id", invoice_month().alias("previous_month"))
        .distinct()
    )
    account_window = Window.partitionBy("account_id").orderBy("previous_month")
    gap_months = month_number("next_month") - month_number("previous_month") - 1
    missing = month_sequence(F.add_months("previous_month", 1), gap_months)
    return (
        account_months.withColumn(
            "next_month", F.lead("previous_month").over(account_window)
        )
        .filter(gap_months > 0)
        .select(
            "account_id",
            F.explode(missing).alias("month"),
            "previous_month",
            "next_month",
        )
    )
