"""Load previews for exports: file manifest, parsed rows, rejected lines and dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.predicates import all_not_null, evaluate_once
from spendlake.integrity.members import entity_columns
from spendlake.schemas import DIMENSIONS, LINEAGE_COLUMNS
from spendlake.sources import Source, open_tables, write_output
from spendlake.sources.export_format import (
    FIELDS,
    describe_files,
    is_charge_candidate,
    is_dimension_source,
    parse_lines,
    with_file_properties,
)
from spendlake.sources.landing import read_exports


def read_parsed_export_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read and parse the export_lines table."""
    return parse_lines(with_file_properties(open_tables(spark, source)["export_lines"]))


def read_typed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every well-formed data line in a landing folder as a typed row, before any business filter.

    A date or amount that cannot be read becomes null, and is counted in invalid_values.
    """
    rows = parse_lines(read_exports(spark, landing_dir)).filter("well_formed")
    fields = (name for name in FIELDS if not name.startswith("account_"))
    return rows.select(*LINEAGE_COLUMNS, *fields, "invoice_date", "invalid_values")


def export_file_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """List each export's line count, header position, invoice date and validation status."""
    data_lines = F.coalesce(F.col("line_count") - F.col("header_line_no"), F.lit(0))
    return describe_files(open_tables(spark, source)["export_lines"]).select(
        "file_name",
        "line_count",
        "header_line_no",
        data_lines.alias("data_lines"),
        "invoice_date",
        F.col("file_status").alias("status"),
    )


def export_line_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each file's lines by class: either a charge or the filter that excludes the line."""
    lines = read_parsed_export_lines(spark, source)
    return lines.groupBy("file_name", "line_class").agg(
        F.count("*").alias("line_count")
    )


def export_rejected_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine candidate charges that cannot be loaded, with the rejection reason and raw text.

    Tax, fee and footer lines, and lines without a project, are intentionally filtered out and do
    not count as rejects. The output table is `export_rejected_lines` under `output_dir`.
    """
    is_missing_date = is_charge_candidate() & F.isnull("invoice_date")
    reason = F.when(is_missing_date, "bad_file_date").otherwise(F.col("fault"))
    rejected_lines = (
        read_parsed_export_lines(spark, source)
        .select(*LINEAGE_COLUMNS, evaluate_once(reason).alias("reason"), "line_text")
        .filter(F.isnotnull("reason"))
    )
    return write_output(rejected_lines, output_dir, "export_rejected_lines")


def export_dimension_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the projects, services and SKUs in the exports, with the name a load would select.

    The first variant ordered by file, name and hierarchy takes precedence. The variants column
    counts the distinct name and hierarchy combinations per id.
    """
    candidates = F.array(
        *(
            F.when(all_not_null(d.columns), F.struct(*entity_columns(d)))
            for d in DIMENSIONS
        )
    )
    variants = (
        read_parsed_export_lines(spark, source)
        .filter(is_dimension_source())
        .select("file_name", F.inline(candidates))
        .filter(F.isnotnull("entity_id"))
        .groupBy("dimension", "entity_id", "entity_name", "hierarchy")
        .agg(F.min("file_name").alias("first_file"))
    )
    return (
        variants.groupBy("dimension", "entity_id")
        .agg(
            F.min(F.struct("first_file", "entity_name", "hierarchy")).alias("winner"),
            F.count("*").alias("variants"),
        )
        .select(
            "dimension",
            "entity_id",
            "winner.entity_name",
            "winner.hierarchy",
            "winner.first_file",
            "variants",
        )
    )
