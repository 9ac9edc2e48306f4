"""Cost totals by dimension name and month.

All facts are counted, including credits and duplicates. Reports grouped by name exclude facts whose
id is null or missing from the dimension, and combine ids that share a name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import Threshold, total
from spendlake.functions.months import invoice_month
from spendlake.reports import defaults
from spendlake.schemas import PROJECT, SERVICE, SKU, Dimension
from spendlake.sources import Source, open_tables

_COST_MEASURES = {"total_cost": "cost"}
_USAGE_AND_COST_MEASURES = {"total_usage": "usage_amount", **_COST_MEASURES}


def _aggregate_by_name(
    tables: Mapping[str, DataFrame],
    dimensions: Sequence[Dimension],
    measures: Mapping[str, str],
    *,
    monthly: bool = False,
) -> DataFrame:
    """Sum `measures` by dimension name and, optionally, month.

    Facts are pre-aggregated by id and date to avoid resolving names and months for every fact.
    """
    by_id = (
        tables["cost_facts"]
        .groupBy(*(d.key for d in dimensions), *(["invoice_date"] if monthly else []))
        .agg(*(total(column).alias(name) for name, column in measures.items()))
    )
    for dimension in dimensions:
        by_id = by_id.join(tables[dimension.table], dimension.key)
    by_name = by_id.groupBy(
        *(d.name for d in dimensions), *([invoice_month()] if monthly else [])
    )
    return by_name.agg(*(total(name).alias(name) for name in measures))


def _compute_all_time_cost(
    tables: Mapping[str, DataFrame],
    dimensions: Sequence[Dimension],
    min_cost: Threshold,
) -> DataFrame:
    return (
        _aggregate_by_name(tables, dimensions, _COST_MEASURES)
        .filter(F.col("total_cost") > min_cost)
        .select("total_cost", *(dimension.name for dimension in dimensions))
        .orderBy("total_cost")
    )


def _compute_monthly_trend(
    tables: Mapping[str, DataFrame], dimension: Dimension, measures: Mapping[str, str]
) -> DataFrame:
    totals = _aggregate_by_name(tables, [dimension], measures, monthly=True)
    return totals.orderBy(F.asc_nulls_last(dimension.name), "month")


def cost_by_service_project(
    spark: SparkSession, source: Source, min_cost: Threshold = defaults.MIN_COST
) -> DataFrame:
    """Return all-time cost totals above `min_cost` per service and project, in ascending order."""
    return _compute_all_time_cost(
        open_tables(spark, source), [SERVICE, PROJECT], min_cost
    )


def cost_by_service(
    spark: SparkSession, source: Source, min_cost: Threshold = defaults.MIN_COST
) -> DataFrame:
    """Return all-time cost totals above `min_cost` per service, in ascending order."""
    return _compute_all_time_cost(open_tables(spark, source), [SERVICE], min_cost)


def cost_by_project(
    spark: SparkSession, source: Source, min_cost: Threshold = defaults.MIN_COST
) -> DataFrame:
    """Return all-time cost totals above `min_cost` per project, in ascending order."""
    return _compute_all_time_cost(open_tables(spark, source), [PROJECT], min_cost)


def monthly_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return total cost per invoice month, including facts with no project, service or SKU."""
    totals = _aggregate_by_name(
        open_tables(spark, source), [], {"monthly_cost": "cost"}, monthly=True
    )
    return totals.orderBy("month")


def monthly_cost_by_project(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost per project and invoice month."""
    return _compute_monthly_trend(open_tables(spark, source), PROJECT, _COST_MEASURES)


def monthly_cost_by_service(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost per service and invoice month."""
    return _compute_monthly_trend(
        open_tables(spark, source), SERVICE, {"service_cost": "cost"}
    )


def monthly_usage_cost_by_sku(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage (summed across units) and cost per SKU and invoice month, null names last."""
    return _compute_monthly_trend(
        open_tables(spark, source), SKU, _USAGE_AND_COST_MEASURES
    )


def monthly_cost_for_project(
    spark: SparkSession, source: Source, project_id: str = defaults.PROJECT_ID
) -> DataFrame:
    """Return cost per service and invoice month for the given project."""
    tables = open_tables(spark, source)
    project_facts = tables["cost_facts"].filter(F.col("project_id") == project_id)
    return _compute_monthly_trend(
        {"cost_facts": project_facts, "services": tables["services"]},
        SERVICE,
        _COST_MEASURES,
    )


def credit_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time cost per credit type, in descending order. Savings are negative."""
    return (
        open_tables(spark, source)["cost_facts"]
        .filter(F.isnotnull("credit_type"))
        .groupBy("credit_type")
        .agg(total("cost").alias("saved_cost"))
        .orderBy(F.desc("saved_cost"))
    )


def sku_usage_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time usage (summed across units) and cost per SKU, by descending cost."""
    totals = _aggregate_by_name(
        open_tables(spark, source), [SKU], _USAGE_AND_COST_MEASURES
    )
    return totals.orderBy(F.desc("total_cost"))
