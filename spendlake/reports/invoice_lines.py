"""Reports at invoice line grain: top costs, running costs and line-over-line changes.

Ties are broken by the lowest cost_id so that results are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.money import Threshold, percent_change, total, sum_where
from spendlake.functions.predicates import all_not_null
from spendlake.operators.joins import join_null_safe, lookup, top_matching
from spendlake.operators.ordered import with_previous_by_runs, with_total_to_date
from spendlake.operators.sieve import sifted
from spendlake.operators.sizes import fits_one_task
from spendlake.reports import defaults
from spendlake.runtime.scratch import materialize
from spendlake.schemas import (
    DIMENSIONS,
    DIMENSION_KEYS,
    PROJECT,
    SERVICE,
    SKU,
    TOTAL,
    Dimension,
)
from spendlake.sources import Source, open_tables

_NAME_COLUMNS = ("service_name", "project_name", "sku_name")
_SERIES_KEYS = (*DIMENSION_KEYS, "credit_type", "cost_type")
_LINE_ORDER = ("invoice_date", "usage_start_date", "cost_id")

# Cost ids are unique, so dropping this many low bits caps each bucket at about a million lines.
_RUN_BITS = 20

# Table name under which `build_candidate_tables` passes candidate series to `running_cost_growth`.
_CANDIDATE_SERIES = "contending_series"


def aggregate_series_by_invoice(facts: DataFrame) -> DataFrame:
    """Return total cost, total usage and the lowest cost_id per series and invoice date."""
    sums = (total(column).alias(column) for column in ("cost", "usage_amount"))
    return facts.groupBy(*_SERIES_KEYS, "invoice_date").agg(
        *sums, F.min("cost_id").alias("cost_id")
    )


def compute_series_totals(
    facts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate cost per series.

    `ceiling` is the sum of positive charges, `dearest` is the highest cost of a line with usage,
    and `is_known` indicates whether all three ids exist in their dimensions.
    """
    totals = facts.groupBy(*_SERIES_KEYS).agg(
        total("cost").alias("cost"),
        sum_where(F.col("cost") > 0).alias("ceiling"),
        F.max(F.when(F.isnotnull("usage_amount"), F.col("cost"))).alias("dearest"),
    )
    match_flags = {d: f"{d.label}_found" for d in (SERVICE, SKU, PROJECT)}
    for dimension, flag in match_flags.items():
        ids = tables[dimension.table].select(dimension.key).distinct()
        totals = totals.join(ids.withColumn(flag, F.lit(True)), dimension.key, "left")
    return totals.withColumn("is_known", all_not_null(match_flags.values())).drop(
        *match_flags.values()
    )


def build_candidate_tables(facts: DataFrame, totals: DataFrame) -> dict[str, DataFrame]:
    """Build pre-filtered tables to replace the facts in `top_cost_rows` and `running_cost_growth`.

    They contain all lines of the series that could appear in either report, based on
    `compute_series_totals`. The reports must use their default limits and must not be filtered by
    project or service.
    """
    running_cost_candidates = _find_running_cost_candidates(
        totals, defaults.TOP_RUNNING_COSTS
    )
    all_candidates = running_cost_candidates.unionByName(
        _find_top_cost_candidates(totals, defaults.TOP_ROWS)
    )
    lines = facts.select(
        "cost_id", *_SERIES_KEYS, "invoice_date", "cost", "usage_amount", "usage_unit"
    )
    lines = materialize(sifted(lines, all_candidates, F.xxhash64(*_SERIES_KEYS)))
    return {"cost_facts": lines, _CANDIDATE_SERIES: running_cost_candidates}


def top_cost_rows(
    spark: SparkSession, source: Source, limit: int = defaults.TOP_ROWS
) -> DataFrame:
    """Return the highest-cost invoice lines that have usage, with project and service names."""
    tables = open_tables(spark, source)
    output_columns = ("invoice_date", "cost", "usage_amount", "usage_unit")
    lines = (
        tables["cost_facts"]
        .filter(all_not_null(["usage_amount", "project_id"]) & (F.col("cost") > 0))
        .select("cost_id", "project_id", "service_id", *output_columns)
    )
    order = [F.desc("cost"), "service_name", "cost_id"]
    services = tables["services"].select(*SERVICE.columns)
    lines = lookup(lines, services, ["service_id"], spread_by=["cost_id"])
    top_lines = top_matching(
        lines, _build_name_lookups(tables, PROJECT), order, limit, spread_by=["cost_id"]
    )
    return top_lines.select(*output_columns, "project_name", "service_name")


def running_cost_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice line with its series' running cost up to and including its invoice date.

    A series is a combination of project, service, SKU, credit type and cost type; null is treated
    as a regular key value.
    """
    lines = _with_running_cost(open_tables(spark, source)["cost_facts"])
    return lines.select("cost_id", "invoice_date", "cost", "running_cost")


def running_cost_growth(
    spark: SparkSession,
    source: Source,
    min_cost: Threshold = defaults.MIN_COST,
    limit: int = defaults.TOP_RUNNING_COSTS,
    project_id: str | None = None,
    service_id: str | None = None,
) -> DataFrame:
    """Return the lines with the highest running cost above `min_cost`, with dimension names.

    `project_id` and `service_id` are optional filters.
    """
    tables = open_tables(spark, source)
    predicate = all_not_null(DIMENSION_KEYS)
    for key, value in {"project_id": project_id, "service_id": service_id}.items():
        if value is not None:
            predicate &= F.col(key) == value
    facts = tables["cost_facts"].filter(predicate)
    candidates = tables.get(_CANDIDATE_SERIES)
    if candidates is None and not fits_one_task(facts):
        totals = materialize(compute_series_totals(facts, tables).drop("dearest"))
        candidates = _find_running_cost_candidates(totals, limit)
    if candidates is None:
        lines = _with_running_cost(facts)
    else:
        top_running_costs = _get_top_running_costs(facts, candidates, limit)
        # Safe to broadcast: at most `limit` rows.
        lines = join_null_safe(
            facts, F.broadcast(top_running_costs), [*_SERIES_KEYS, "invoice_date"]
        )
    above_threshold = lines.filter(F.col("running_cost") > min_cost)
    order = [F.desc("running_cost"), "cost_id"]
    detail_columns = (
        "invoice_date",
        "credit_type",
        "cost_type",
        "sku_id",
        "usage_unit",
        "running_cost",
    )
    top_lines = top_matching(
        above_threshold,
        _build_name_lookups(tables, *DIMENSIONS),
        order,
        limit,
        spread_by=["cost_id"],
    )
    return top_lines.select("cost_id", *_NAME_COLUMNS, *detail_columns)


def row_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each invoice line with the previous line for the same project, service and SKU.

    Lines are ordered by invoice date, usage start date and cost_id, regardless of time gaps.
    """
    return _with_line_change(
        open_tables(spark, source)["cost_facts"], "cost_id"
    ).select(
        "cost_id",
        "cost",
        F.col("previous.cost_id").alias("previous_cost_id"),
        F.col("previous.cost").alias("previous_cost"),
        "percent_change",
    )


def row_percent_change(
    spark: SparkSession,
    source: Source,
    min_percent: int = defaults.MIN_PERCENT,
    limit: int = defaults.TOP_ROWS,
) -> DataFrame:
    """Return the invoice lines with the largest percentage cost increase.

    Each line is compared with the previous line for the same project, service and SKU.
    """
    tables = open_tables(spark, source)
    lines = _with_line_change(tables["cost_facts"].filter(all_not_null(DIMENSION_KEYS)))
    increases = lines.filter(F.col("percent_change") > min_percent)
    order = [F.desc("percent_change"), "cost_id"]
    previous_cost = F.col("previous.cost").alias("previous_month_running_costs")
    top_lines = top_matching(
        increases,
        _build_name_lookups(tables, *DIMENSIONS),
        order,
        limit,
        spread_by=["cost_id"],
    )
    return top_lines.select(
        "cost_id",
        *_NAME_COLUMNS,
        "invoice_date",
        "cost",
        previous_cost,
        "percent_change",
    )


def _with_running_cost(facts: DataFrame) -> DataFrame:
    return with_total_to_date(
        facts,
        _SERIES_KEYS,
        "invoice_date",
        "cost",
        "running_cost",
        spread_by=["cost_id"],
    )


def _find_running_cost_candidates(totals: DataFrame, limit: int) -> DataFrame:
    """Return the series with known ids whose running cost could rank in the top `limit`.

    A series' final running cost equals its total, so the top totals give a threshold. A series
    whose positive charges sum to less than that threshold cannot reach it on any date.
    """
    known_series = totals.filter("is_known")
    threshold = (
        known_series.orderBy(F.desc("cost")).limit(limit).agg(F.min("cost")).scalar()
    )
    return materialize(
        known_series.filter(F.col("ceiling") >= threshold).select(*_SERIES_KEYS)
    )


def _find_top_cost_candidates(totals: DataFrame, limit: int) -> DataFrame:
    """Return the series that could contain one of the `limit` highest-cost lines with usage.

    The threshold comes from the maximum line costs of the top `limit` series with known ids. Any
    series may qualify, since the report does not require a line to have a known SKU.
    """
    top_series = totals.filter("is_known").orderBy(F.desc("dearest")).limit(limit)
    threshold = top_series.agg(
        F.when(F.count("dearest") == limit, F.min("dearest")).otherwise(0)
    ).scalar()
    return totals.filter(F.col("dearest") >= threshold).select(*_SERIES_KEYS)


def _get_top_running_costs(
    facts: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    """Return the series and dates with the `limit` highest running costs among `candidates`.

    Lines with the same series and date share a running cost, so they can be pre-aggregated.
    """
    lines = lookup(
        facts,
        candidates,
        _SERIES_KEYS,
        "left_semi",
        spread_by=["cost_id"],
        null_safe=True,
    )
    running_window = Window.partitionBy(*_SERIES_KEYS).orderBy("invoice_date")
    return (
        aggregate_series_by_invoice(lines)
        .withColumn("running_cost", F.sum("cost").over(running_window).cast(TOTAL))
        .orderBy(F.desc("running_cost"), "cost_id")
        .limit(limit)
        .select(*_SERIES_KEYS, "invoice_date", "running_cost")
    )


def _with_line_change(facts: DataFrame, *extra_lag_columns: str) -> DataFrame:
    lines = facts.select(*DIMENSION_KEYS, *_LINE_ORDER, "cost")
    run_keys = [
        F.col("invoice_date"),
        F.col("usage_start_date"),
        F.shiftright("cost_id", _RUN_BITS),
    ]
    lagged = with_previous_by_runs(
        lines, DIMENSION_KEYS, _LINE_ORDER, ["cost", *extra_lag_columns], run_keys
    )
    change = percent_change(F.col("cost"), F.col("previous.cost"))
    return lagged.withColumn("percent_change", change)


def _build_name_lookups(
    tables: Mapping[str, DataFrame], *dimensions: Dimension
) -> dict[str, DataFrame]:
    return {d.key: tables[d.table].select(d.key, d.name) for d in dimensions}
