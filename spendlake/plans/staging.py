"""Convert exports to staging tables for later validation, merging or restatement."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.joins import union_all
from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.scratch import materialize, staging_area
from spendlake.schemas import CHARGE_COLUMNS, DIMENSIONS, LINEAGE_COLUMNS
from spendlake.sources import Source, open_tables, write_output
from spendlake.sources.export_format import (
    is_charge_candidate,
    is_dimension_source,
    parse_lines,
    rejection_reason,
    with_file_properties,
)
from spendlake.sources.landing import read_exports


def archive_exports(spark: SparkSession, landing_dir: str, batch_dir: str) -> DataFrame:
    """Write every raw export line to `export_lines`, the input table for the export checks.

    Files that yield no lines go to `unread_files` with a reason. `landed_at` is the file's
    modification time. Returns the row counts of both tables.
    """
    landed_at = F.timestamp_micros("modified_at").alias("landed_at")
    reason = F.col("file_status").alias("reason")
    is_line = F.col("line_no") > 0
    with staging_area(spark):
        lines = read_exports(spark, landing_dir)
        tables = {
            "export_lines": lines.filter(is_line).select(
                *LINEAGE_COLUMNS, "line_text", landed_at
            ),
            "unread_files": lines.filter(~is_line).select("file_name", reason),
        }
        return _write_and_union(spark, tables, batch_dir)


def stage_exports(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse `export_lines` into the four staged tables and `staged_rejects`; return row counts.

    Malformed charges, and lines from files without a header or a valid invoice date, go to
    `staged_rejects` with a reason and their raw text. Malformed charges are also staged with their
    parseable values and `fault`, so that a merge can reject the charge or its whole file.
    """
    lines = with_file_properties(open_tables(spark, source)["export_lines"])
    with staging_area(spark):
        parsed = parse_for_staging(lines, "landed_at")
        dimension_rows = parsed.filter(is_dimension_source())
        tables = {
            d.staged_table: dimension_rows.select("file_name", *d.columns)
            .dropna(subset=d.key)
            .distinct()
            for d in DIMENSIONS
        }
        charges = parsed.filter((F.col("file_status") == "ok") & is_charge_candidate())
        tables["staged_costs"] = charges.select(
            *LINEAGE_COLUMNS, *CHARGE_COLUMNS, "landed_at", "fault"
        )
        rejects = parsed.filter(F.isnotnull("reason"))
        tables["staged_rejects"] = rejects.select(
            *LINEAGE_COLUMNS, "reason", "line_text"
        )
        return _write_and_union(spark, tables, output_dir)


def parse_for_staging(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse and materialize export lines for reuse. Only rejects carry raw text and a reason."""
    parsed = parse_lines(lines).withColumn("reason", rejection_reason())
    projected = parsed.select(
        *LINEAGE_COLUMNS,
        *CHARGE_COLUMNS,
        *(attribute for dimension in DIMENSIONS for attribute in dimension.attributes),
        *extra_columns,
        "file_status",
        "line_class",
        "fault",
        "reason",
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
    )
    return materialize(projected)


def _write_and_union(
    spark: SparkSession, tables: dict[str, DataFrame], output_dir: str | None
) -> DataFrame:
    def write_and_count(table: str) -> DataFrame:
        written_df = write_output(tables[table], output_dir, f"{table}.parquet")
        return written_df.agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )

    return union_all(
        run_concurrently(spark, (partial(write_and_count, table) for table in tables))
    )
