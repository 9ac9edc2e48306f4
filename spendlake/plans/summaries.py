"""Summarize load results from the tables that the load wrote."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import or_zero, total
from spendlake.functions.months import invoice_month
from spendlake.operators.joins import union_all
from spendlake.operators.periods import invoice_totals
from spendlake.plans.publish import join_dimensions
from spendlake.schemas import (
    CHARGE_COLUMNS,
    DIMENSIONS,
    LINEAGE_COLUMNS,
    STAGED_TABLES,
    STAR_TABLES,
)

TableSet = Mapping[str, DataFrame]


def get_loaded_facts(tables: TableSet) -> DataFrame:
    """Return the facts inserted by loads, with their source file and line number."""
    facts = tables["cost_facts"].filter(F.isnotnull("file_name"))
    return facts.select(*LINEAGE_COLUMNS, "cost_id", *CHARGE_COLUMNS)


def get_loaded_facts_with_names(tables: TableSet) -> DataFrame:
    """Return the loaded facts with project, service and SKU names from the dimension tables."""
    return join_dimensions(get_loaded_facts(tables), tables)


def summarize_growth_by_invoice(tables: TableSet) -> DataFrame:
    """Per invoice date: the facts that the warehouse started with, those loaded, and their cost."""
    return (
        tables["cost_facts"]
        .groupBy("invoice_date")
        .agg(
            F.count_if(F.isnull("file_name")).alias("old_rows"),
            F.count("file_name").alias("added_rows"),
            total("cost").alias("total_cost"),
        )
    )


def build_monthly_statement(tables: TableSet) -> DataFrame:
    """Return the total cost per project name, service name and month."""
    return (
        invoice_totals(tables["cost_facts"], ["project_id", "service_id"])
        .join(tables["services"], "service_id")
        .join(tables["projects"], "project_id")
        .groupBy("project_name", "service_name", invoice_month())
        .agg(total("cost").alias("total_cost"))
    )


def summarize_file_loads(tables: TableSet) -> DataFrame:
    """Return the ledger entry of each file with charges, plus its fact table row count and cost."""
    loaded_totals = (
        get_loaded_facts(tables)
        .groupBy("file_name")
        .agg(F.count("*").alias("loaded_rows"), total("cost").alias("loaded_cost"))
    )
    return (
        tables["loaded_files"]
        .filter(F.col("staged_rows") > 0)
        .drop("loaded_rows")
        .join(loaded_totals, "file_name", "left")
        .fillna(0, ["loaded_rows"])
        .withColumn("loaded_cost", or_zero("loaded_cost"))
    )


def summarize_ledger(tables: TableSet) -> DataFrame:
    """Return the file count and the staged, invalid and loaded row counts per ledger status."""
    row_totals = (
        F.sum(name).alias(name) for name in ("staged_rows", "bad_rows", "loaded_rows")
    )
    by_status = tables["loaded_files"].groupBy("status")
    return by_status.agg(F.count("*").alias("files"), *row_totals).orderBy("status")


def summarize_landed_files(tables: TableSet) -> DataFrame:
    """Return the count and total cost of the charges that the ingest stream stored per export."""
    return (
        tables["landed_charges"]
        .groupBy("file_name", "invoice_date")
        .agg(F.count("*").alias("stored_rows"), total("cost").alias("total_cost"))
    )


def reconcile_row_counts(
    staged: TableSet, before: TableSet, after: TableSet
) -> DataFrame:
    """Count the staged rows a merge rejected, skipped as duplicates or inserted, per star table."""
    rejected_count = F.col("rejects_after") - F.col("rejects_before")
    inserted_count = F.col("rows_after") - F.col("rows_before")
    rejects_before = _get_rejects_by_table(before)
    rejects_after = _get_rejects_by_table(after)
    counts = union_all(
        _count_table_rows(
            staged_rows=staged[staged_table],
            rows_before=before[table],
            rows_after=after[table],
            rejects_before=rejects_before[table],
            rejects_after=rejects_after[table],
        ).withColumn("table_name", F.lit(table))
        for table, staged_table in zip(STAR_TABLES, STAGED_TABLES, strict=True)
    )
    return counts.select(
        "table_name",
        "rows_before",
        rejected_count.alias("rejected_rows"),
        (F.col("staged_rows") - rejected_count - inserted_count).alias("skipped_rows"),
        inserted_count.alias("inserted_rows"),
        "rows_after",
    )


def _get_rejects_by_table(tables: TableSet) -> dict[str, DataFrame]:
    dimension_rejects = tables["rejected_dimensions"]
    by_dimension = {
        d.table: dimension_rejects.filter(F.col("dimension") == d.label)
        for d in DIMENSIONS
    }
    return by_dimension | {"cost_facts": tables["rejected_costs"]}


def _count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after its keyword."""
    table_tag = F.col("part")
    tagged = union_all(
        df.select(F.lit(name).alias("part")) for name, df in tables.items()
    )
    return tagged.agg(*(F.count_if(table_tag == name).alias(name) for name in tables))
