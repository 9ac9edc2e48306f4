"""Cost trends by calendar month, in contrast to the standard reports, which compare invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.arrays import median_of_sorted
from spendlake.functions.money import Threshold, or_zero, percent_change, total
from spendlake.functions.months import month_number, month_sequence, shift_month
from spendlake.functions.predicates import (
    all_not_null,
    evaluate_once,
    first_matching_label,
)
from spendlake.operators.periods import monthly_totals
from spendlake.reports import defaults
from spendlake.sources import Source, open_tables


def calendar_month_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each project's month-over-month and year-over-year cost change.

    A project's series runs from its first invoice to the latest invoice in the fact table. Months
    without charges are filled with a cost of 0.
    """
    facts = open_tables(spark, source)["cost_facts"]
    end_exclusive = facts.agg(month_number(F.max("invoice_date")) + 1).scalar()
    project_window = Window.partitionBy("project_id").orderBy("month")
    next_billed_month = F.coalesce(
        month_number(F.lead("month").over(project_window)), end_exclusive
    )
    gap_filled = (
        monthly_totals(facts.filter(F.isnotnull("project_id")), ["project_id"])
        .withColumn("months", next_billed_month - month_number("month"))
        .select(
            "project_id",
            "cost",
            F.posexplode(month_sequence(F.col("month"), F.col("months"))).alias(
                "idle", "month"
            ),
        )
        .select(
            "project_id",
            "month",
            or_zero(F.when(F.col("idle") == 0, F.col("cost"))).alias("cost"),
        )
    )
    return gap_filled.withColumns(
        {
            "previous_month_cost": F.lag("cost").over(project_window),
            "previous_year_cost": F.lag("cost", 12).over(project_window),
        }
    ).withColumns(
        {
            "month_percent": percent_change(
                F.col("cost"), F.col("previous_month_cost")
            ),
            "year_percent": percent_change(F.col("cost"), F.col("previous_year_cost")),
        }
    )


def started_and_stopped_spend(
    spark: SparkSession, source: Source, month: date = defaults.MONTH
) -> DataFrame:
    """Find the SKUs that a project started, resumed or stopped paying for in `month`.

    Percent changes miss these because one of the two months has no data. cost is the total for
    `month`, or for the previous month if the spend stopped.
    """
    current_month = shift_month(month, 0)
    previous_month = shift_month(month, -1)
    day, cost = F.col("invoice_date"), F.col("cost")
    sku_spend = (
        open_tables(spark, source)["cost_facts"]
        .filter(day < shift_month(month, 1))
        .groupBy("project_id", "service_id", "sku_id")
        .agg(
            total(F.when(day >= current_month, cost)).alias("now"),
            total(F.when((day >= previous_month) & (day < current_month), cost)).alias(
                "before"
            ),
            F.trunc(F.max(F.when(day < current_month, day)), "month").alias(
                "last_billed_month"
            ),
        )
    )
    status = first_matching_label(
        {
            "stopped": F.isnull("now"),
            "resumed": F.isnotnull("last_billed_month"),
            "started": F.lit(True),
        }
    )
    return sku_spend.filter(F.isnull("now") != F.isnull("before")).select(
        "project_id",
        "service_id",
        "sku_id",
        status.alias("status"),
        F.coalesce("now", "before").alias("cost"),
        "last_billed_month",
    )


def sustained_growth_streaks(
    spark: SparkSession, source: Source, min_rises: int = 3
) -> DataFrame:
    """Find streaks of monthly cost increases per project. An unbilled month ends a streak."""
    facts = open_tables(spark, source)["cost_facts"].filter(F.isnotnull("project_id"))
    project_window = Window.partitionBy("project_id").orderBy("month")
    is_increase = (F.lag("month").over(project_window) == F.add_months("month", -1)) & (
        F.col("cost") > F.lag("cost").over(project_window)
    )
    return (
        monthly_totals(facts, ["project_id"])
        .withColumn("opening", F.when(is_increase, None).otherwise(F.col("month")))
        .withColumn("start_month", F.max("opening").over(project_window))
        .groupBy("project_id", "start_month")
        .agg(
            F.max("month").alias("end_month"),
            (F.count("*") - 1).cast("int").alias("rises"),
            F.min("cost").alias("start_cost"),
            F.max("cost").alias("end_cost"),
        )
        .filter(F.col("rises") >= min_rises)
    )


def cost_spike_alerts(
    spark: SparkSession,
    source: Source,
    factor: Threshold = 2,
    min_excess: Threshold = defaults.MIN_COST,
    lookback_months: int = 6,
    min_history_months: int = 3,
) -> DataFrame:
    """Find months in which a project's service cost exceeds `factor` times its rolling median.

    The baseline is the median of the billed months within `lookback_months`, and must be positive.
    `min_excess` filters out small absolute increases.
    """
    keys = ["project_id", "service_id"]
    facts = open_tables(spark, source)["cost_facts"].filter(all_not_null(keys))
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy(month_number("month"))
        .rangeBetween(-lookback_months, -1)
    )
    cost, baseline = F.col("cost"), F.col("baseline")
    median = median_of_sorted(F.sort_array("history")).cast("decimal(26,3)")
    return (
        monthly_totals(facts, keys)
        .withColumn("history", F.collect_list("cost").over(lookback_window))
        .filter((F.size("history") >= min_history_months) & (cost > min_excess))
        .withColumn("baseline", evaluate_once(median))
        .filter(
            (cost > baseline * factor) & (cost > baseline + min_excess) & (baseline > 0)
        )
        .select(
            *keys, "month", cost, baseline, F.size("history").alias("history_months")
        )
    )
