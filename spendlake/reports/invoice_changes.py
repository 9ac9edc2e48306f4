"""Invoice-over-invoice cost changes for reports and dashboard panels.

The previous invoice is the latest earlier one, whether in the same month or many months back. Facts
are pre-aggregated by invoice date, so a window partition has one row per date even for a hot key.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.money import Threshold, percent_change
from spendlake.operators.joins import union_all
from spendlake.operators.periods import invoice_totals
from spendlake.reports import defaults
from spendlake.schemas import PROJECT, SERVICE, Dimension
from spendlake.sources import Source, facts_between, open_tables


def with_invoice_change(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add previous_invoice_date, previous_cost and percent_change to invoice totals."""
    window = Window.partitionBy(*keys).orderBy("invoice_date")
    return totals.withColumns(
        {
            "previous_invoice_date": F.lag("invoice_date").over(window),
            "previous_cost": F.lag("cost").over(window),
        }
    ).withColumn(
        "percent_change", percent_change(F.col("cost"), F.col("previous_cost"))
    )


def _find_cost_increases(
    facts: DataFrame,
    dimension_df: DataFrame,
    dimension: Dimension,
    min_percent: int,
    min_cost: Threshold | None,
) -> DataFrame:
    """Return invoice totals that increased by more than `min_percent`, joined to their dimension.

    Totals at or below `min_cost` are filtered out before the comparison.
    """
    totals = invoice_totals(facts, [dimension.key])
    if min_cost is not None:
        totals = totals.filter(F.col("cost") > min_cost)
    changes = with_invoice_change(totals, [dimension.key])
    return changes.filter(F.col("percent_change") > min_percent).join(
        dimension_df, dimension.key
    )


def _get_top_cost_increases(
    tables: Mapping[str, DataFrame],
    dimension: Dimension,
    invoice_date: date,
    min_percent: int,
    limit: int,
    min_cost: Threshold | None = None,
) -> DataFrame:
    # The comparison only looks back, so later invoices can be pruned. All earlier ones are needed.
    history = facts_between(tables, None, invoice_date).filter(
        F.col("invoice_date") <= invoice_date
    )
    return (
        _find_cost_increases(
            history, tables[dimension.table], dimension, min_percent, min_cost
        )
        .filter(F.col("invoice_date") == invoice_date)
        .orderBy(F.desc("percent_change"), dimension.key)
        .limit(limit)
        .select(
            "cost",
            dimension.name,
            "invoice_date",
            F.col("previous_cost").alias("previous_month_running_costs"),
            "percent_change",
        )
    )


def project_percent_change(
    spark: SparkSession,
    source: Source,
    invoice_date: date = defaults.INVOICE_DATE,
    min_percent: int = defaults.MIN_PERCENT,
    limit: int = defaults.TOP_ROWS,
) -> DataFrame:
    """Return the projects with the largest percentage cost increase on `invoice_date`."""
    return _get_top_cost_increases(
        open_tables(spark, source), PROJECT, invoice_date, min_percent, limit
    )


def service_percent_change(
    spark: SparkSession,
    source: Source,
    invoice_date: date = defaults.INVOICE_DATE,
    min_percent: int = defaults.MIN_PERCENT,
    limit: int = defaults.TOP_ROWS,
) -> DataFrame:
    """Return the services with the largest percentage cost increase on `invoice_date`."""
    return _get_top_cost_increases(
        open_tables(spark, source), SERVICE, invoice_date, min_percent, limit
    )


def panel_project_percent_change(
    spark: SparkSession,
    source: Source,
    invoice_date: date = defaults.INVOICE_DATE,
    min_cost: Threshold = defaults.MIN_COST,
    min_percent: int = defaults.MIN_PERCENT,
    limit: int = defaults.TOP_ROWS,
) -> DataFrame:
    """Return the fastest-growing projects panel, using only invoice totals above `min_cost`."""
    tables = open_tables(spark, source)
    top_increases = _get_top_cost_increases(
        tables, PROJECT, invoice_date, min_percent, limit, min_cost
    )
    return top_increases.select("project_name", "percent_change")


def panel_service_percent_change(
    spark: SparkSession,
    source: Source,
    invoice_date: date = defaults.INVOICE_DATE,
    min_cost: Threshold = defaults.MIN_COST,
    min_percent: int = defaults.MIN_PERCENT,
    limit: int = defaults.TOP_ROWS,
) -> DataFrame:
    """Return the fastest-growing services panel, using only invoice totals above `min_cost`."""
    tables = open_tables(spark, source)
    top_increases = _get_top_cost_increases(
        tables, SERVICE, invoice_date, min_percent, limit, min_cost
    )
    return top_increases.select("service_name", "percent_change")


def panel_history(
    spark: SparkSession,
    source: Source,
    min_cost: Threshold = defaults.MIN_COST,
    min_percent: int = defaults.MIN_PERCENT,
    limit: int = defaults.TOP_ROWS,
) -> DataFrame:
    """Return both dashboard panels for every invoice date, with each entry's rank."""
    tables = open_tables(spark, source)
    increases = union_all(
        _find_cost_increases(
            tables["cost_facts"], tables[d.table], d, min_percent, min_cost
        ).select(
            F.lit(d.label).alias("panel"),
            "invoice_date",
            F.col(d.key).alias("entity_id"),
            F.col(d.name).alias("entity_name"),
            "percent_change",
        )
        for d in (SERVICE, PROJECT)
    )
    # Spark also applies the row_number limit before the shuffle, so no date can overload a task.
    rank_window = Window.partitionBy("panel", "invoice_date").orderBy(
        F.desc("percent_change"), "entity_id"
    )
    return (
        increases.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .select(
            "panel",
            "invoice_date",
            "position",
            "entity_id",
            "entity_name",
            "percent_change",
        )
    )


def period_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each invoice total with the previous one for the same project and service."""
    keys = ["project_id", "service_id"]
    return with_invoice_change(
        invoice_totals(open_tables(spark, source)["cost_facts"], keys), keys
    )
