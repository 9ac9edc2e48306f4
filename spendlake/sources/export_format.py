"""Define the billing export format and parse its lines into typed, classified rows.

An export is a text file for one account and invoice. It starts with key-value lines, one of which
holds the invoice date. A header line follows, and every line after it is a data line whose fields
are mapped by position, regardless of the header names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.csv_fields import parse_amount, parse_date, split_fields
from spendlake.functions.predicates import (
    all_not_null,
    evaluate_once,
    first_matching_label,
)
from spendlake.operators.joins import lookup
from spendlake.operators.sizes import with_known_size

# Markers used to classify export lines.
HEADER_PREFIX = "Billing account name"
DATE_LINE_PATTERN = "Invoice.date"
DATE_LINE_LIMIT = 8
ACCOUNT_FEE_TEXT = "Charges not specific to a project"
FOOTER_PREFIX = ",,,"
TAX_FIELD = ",Tax,"

# The fields of a data line, in order. Extra fields are ignored.
FIELDS = (
    "account_name",
    "account_id",
    "project_name",
    "project_id",
    "project_hierarchy",
    "service_name",
    "service_id",
    "sku_name",
    "sku_id",
    "credit_type",
    "cost_type",
    "usage_start_date",
    "usage_end_date",
    "usage_amount",
    "usage_unit",
    "unrounded_cost",
    "cost",
)
_DATE_FIELDS = ("usage_start_date", "usage_end_date")
_COST_FIELDS = ("unrounded_cost", "cost")
_AMOUNT_FIELDS = ("usage_amount", *_COST_FIELDS)


def is_header(text: Column) -> Column:
    return text.startswith(HEADER_PREFIX)


def is_invoice_date_line(text: Column) -> Column:
    return text.rlike(f"(?s){DATE_LINE_PATTERN}")


def derive_file_properties(header_line_no: Column, date_line: Column) -> list[Column]:
    """Derive header_line_no, invoice_date and file_status from a file's header and date lines."""
    invoice_date = parse_date(F.split_part(date_line, F.lit(","), F.lit(2)))
    error_status = first_matching_label(
        {
            "no_header": header_line_no.isNull(),
            "no_invoice_date": date_line.isNull(),
            "bad_invoice_date": invoice_date.isNull(),
        }
    )
    return [
        header_line_no.alias("header_line_no"),
        invoice_date.alias("invoice_date"),
        F.coalesce(error_status, F.lit("ok")).alias("file_status"),
    ]


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines (file_name, line_no, line_text) into per-file properties and line counts."""
    text = F.col("line_text")
    line_no = F.col("line_no")
    is_date_line = (line_no <= DATE_LINE_LIMIT) & is_invoice_date_line(text)
    # Keep the text of date lines only, so a hash aggregate reduces each file to a few rows.
    markers_df = lines_df.groupBy(
        "file_name", F.when(is_date_line, text).alias("date_line")
    ).agg(
        F.count("*").alias("line_count"),
        F.min(F.when(is_header(text), line_no)).alias("header_line_no"),
        F.min(F.when(is_date_line, line_no)).alias("date_line_no"),
    )
    return markers_df.groupBy("file_name").agg(
        F.sum("line_count").alias("line_count"),
        *derive_file_properties(
            F.min("header_line_no"), F.min_by("date_line", "date_line_no")
        ),
    )


def with_file_properties(lines_df: DataFrame) -> DataFrame:
    """Add header_line_no, invoice_date and file_status to every line."""
    files_df = with_known_size(describe_files(lines_df).drop("line_count"))
    return lookup(lines_df, files_df, ["file_name"], spread_by=["line_no"])


def is_data_line() -> Column:
    return F.col("line_no") > F.col("header_line_no")


def parse_lines(df: DataFrame) -> DataFrame:
    """Parse lines that have file properties, adding typed fields and these validation columns:

    well_formed: true for a data line with valid quoting and all fields; otherwise all are null.
    invalid_values: the number of non-empty dates and amounts that failed to parse and became null.
    line_class: preamble, not_project_specific, closing, tax, malformed, no_project or charge.
    fault: why a candidate charge is rejected: malformed, missing_value, bad_date or bad_amount.
        Null for valid charges and for intentionally excluded lines.
    """
    text = F.col("line_text")
    values = F.col("_values")
    split_df = df.withColumn(
        "_values", evaluate_once(F.when(is_data_line(), split_fields(text)))
    )
    checked_df = split_df.withColumn(
        "_values", F.when(F.size(values) >= len(FIELDS), values)
    )
    raw = {name: f"_raw_{name}" for name in (*_DATE_FIELDS, *_AMOUNT_FIELDS)}
    fields_df = checked_df.withColumns(
        {
            raw.get(name, name): F.nullif(values[i], F.lit(""))
            for i, name in enumerate(FIELDS)
        }
    )
    typed_df = fields_df.withColumns(
        {name: parse_date(F.col(raw[name])) for name in _DATE_FIELDS}
        | {name: parse_amount(F.col(raw[name])) for name in _AMOUNT_FIELDS}
    )

    invalid_flags = {name: F.isnotnull(raw[name]) & F.isnull(name) for name in raw}
    line_class = first_matching_label(
        {
            "preamble": F.isnull("header_line_no") | ~is_data_line(),
            "not_project_specific": text.contains(ACCOUNT_FEE_TEXT),
            "closing": text.startswith(FOOTER_PREFIX),
            "tax": text.contains(TAX_FIELD),
            "malformed": values.isNull(),
            "no_project": F.isnull("project_id"),
            "charge": F.lit(True),
        }
    )
    validation_error = first_matching_label(
        {
            "malformed": values.isNull(),
            "missing_value": ~all_not_null(
                raw[name] for name in (*_DATE_FIELDS, *_COST_FIELDS)
            ),
            "bad_date": ~all_not_null(_DATE_FIELDS),
            "bad_amount": F.col("invalid_values") > 0,
        }
    )
    return (
        typed_df.withColumns(
            {
                "well_formed": values.isNotNull(),
                "invalid_values": sum(
                    flag.cast("int") for flag in invalid_flags.values()
                ),
                "line_class": line_class,
            }
        )
        .withColumn("fault", F.when(is_charge_candidate(), validation_error))
        .drop("_values", *raw.values())
    )


def is_charge_candidate() -> Column:
    """True for parsed lines that must be either loaded or rejected."""
    return F.col("line_class").isin("charge", "malformed")


def is_valid_charge() -> Column:
    """True for parsed lines of a loadable file that hold a complete charge to a project."""
    return (
        (F.col("file_status") == "ok")
        & (F.col("line_class") == "charge")
        & F.isnull("fault")
    )


def is_dimension_source() -> Column:
    """True for parsed lines that supply project, service and SKU names, even if not loaded."""
    return (F.col("file_status") == "ok") & F.col("line_class").isin(
        "charge", "no_project"
    )


def rejection_reason() -> Column:
    """Return why a parsed line is rejected: the file-level error, or else the line-level one."""
    return F.when(F.col("file_status") != "ok", F.col("file_status")).otherwise(
        F.col("fault")
    )
