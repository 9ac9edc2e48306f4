"""Cost analysis by usage date rather than invoice date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.money import from_cents, integer_divide, to_cents, total
from spendlake.functions.months import month_number
from spendlake.functions.predicates import all_not_null
from spendlake.schemas import TOTAL
from spendlake.sources import Source, open_tables


def _count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    return F.datediff(end, start) + 1


def daily_amortized_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each service's daily cost, amortizing every charge evenly over its usage period.

    Daily amounts are truncated toward zero to whole cents, and the last day gets the remainder.
    Facts are not exploded into days: each period emits deltas only at its start and end, and a
    running sum of the deltas gives the days in between, regardless of the period's length.
    """
    date_columns = ("usage_start_date", "usage_end_date")
    start, end = F.col("first_day"), F.col("last_day")
    cents = to_cents(F.col("cost")).cast("bigint")
    days = _count_days_inclusive(start, end)
    periods = (
        open_tables(spark, source)["cost_facts"]
        .withColumns(
            {"first_day": F.least(*date_columns), "last_day": F.greatest(*date_columns)}
        )
        .groupBy("service_id", start, end)
        .agg(
            F.sum(integer_divide(cents, days)).alias("daily"),
            F.sum(cents % days).alias("rest"),
            F.count("*").alias("facts"),
        )
    )

    def build_delta(day: Column, amount: Column, count: Column) -> Column:
        return F.struct(day.alias("day"), amount.alias("cents"), count.alias("count"))

    daily_cents = F.col("daily")
    remainder_cents = F.col("rest")
    fact_count = F.col("facts")
    period_deltas = F.array(
        build_delta(start, daily_cents, fact_count),
        build_delta(end, remainder_cents, F.lit(0)),
        build_delta(F.date_add(end, 1), -daily_cents - remainder_cents, -fact_count),
    )
    daily_deltas = (
        periods.select("service_id", F.inline(period_deltas))
        .groupBy("service_id", "day")
        .agg(F.sum("cents").alias("cents"), F.sum("count").alias("count"))
    )
    service_window = Window.partitionBy("service_id").orderBy("day")
    intervals = daily_deltas.withColumns(
        {
            "until": F.date_sub(F.lead("day").over(service_window), 1),
            "daily_cost": from_cents(F.sum("cents").over(service_window)),
            "active_facts": F.sum("count").over(service_window),
        }
    )
    return intervals.filter(F.col("active_facts") > 0).select(
        "service_id",
        F.explode(F.sequence("day", "until")).alias("usage_day"),
        "daily_cost",
        "active_facts",
    )


def late_billed_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billed and cumulative cost of each usage month by billing lag in months."""
    months_late = month_number("invoice_date") - month_number("usage_start_date")
    cumulative_window = Window.partitionBy("usage_month").orderBy("months_late")
    return (
        open_tables(spark, source)["cost_facts"]
        .groupBy(
            F.trunc("usage_start_date", "month").alias("usage_month"),
            months_late.alias("months_late"),
        )
        .agg(F.count("*").alias("row_count"), total("cost").alias("billed_cost"))
        .withColumn(
            "cumulative_cost", F.sum("billed_cost").over(cumulative_window).cast(TOTAL)
        )
    )


def continuous_usage_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping or adjacent usage periods into continuous spans per project and SKU.

    overlap_days counts the days billed more than once. Credits and reversed periods are excluded.
    """
    keys = ["project_id", "sku_id"]
    start = F.col("usage_start_date")
    end = F.col("usage_end_date")
    # Pre-aggregate by start date so each window partition has at most one row per calendar day.
    periods = (
        open_tables(spark, source)["cost_facts"]
        .filter(F.isnull("credit_type") & all_not_null(keys) & (start <= end))
        .groupBy(*keys, start)
        .agg(
            F.max(end).alias("reach"),
            F.count("*").alias("fact_count"),
            total("cost").alias("cost"),
            F.sum(_count_days_inclusive(start, end)).alias("billed_days"),
        )
    )
    usage_window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max("reach").over(
        usage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_span = F.coalesce(F.datediff(start, previous_max_end) <= 1, F.lit(False))
    return (
        periods.withColumn("opening", F.when(~continues_span, start))
        .withColumn("span_start", F.max("opening").over(usage_window))
        .groupBy(*keys, "span_start")
        .agg(
            F.max("reach").alias("span_end"),
            F.sum("fact_count").alias("fact_count"),
            total("cost").alias("total_cost"),
            (
                F.sum("billed_days")
                - _count_days_inclusive("span_start", F.max("reach"))
            ).alias("overlap_days"),
        )
    )
