"""Monthly cost trends and forecasts per project."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spendlake.functions.arrays import median_of_sorted
from spendlake.functions.money import or_zero
from spendlake.functions.months import month_number, shift_month
from spendlake.operators.periods import monthly_totals
from spendlake.reports import defaults
from spendlake.runtime.scratch import materialize
from spendlake.sources import Source, facts_between, open_tables

# The baseline forecast is the median of the last three billed months, which is robust to a spike.
# These are the grid search values for each adjustment to that baseline.
_PARAM_GRID = {
    # Weight given to the latest month's cost.
    "recency": (0.0, 0.2),
    # Fraction of the increase over the yearly median to extrapolate; -1 reverts to that median.
    "momentum": (-1.0, -0.5, 0.0, 0.25, 0.5, 1.0),
    # Growth rate shared by all projects.
    "growth": (-0.03, 0.0, 0.03, 0.08),
}
_YEAR = 12


def project_cost_trend(
    spark: SparkSession, source: Source, min_months: int = 3
) -> DataFrame:
    """Fit a least-squares line to each project's billed months and extrapolate one month ahead.

    `r_squared` is the fraction of variance explained by the fit, or null if the cost is constant.
    """
    facts = open_tables(spark, source)["cost_facts"].filter(F.isnotnull("project_id"))
    x = month_number("month").cast("bigint")
    y = F.col("cost")
    count = F.count("*")
    # Exact sums give a constant series a slope of exactly 0. The spread_* columns are (co)variances
    # scaled by count**2. Squaring costs requires floating point, so subtract the minimum cost first
    # to preserve cent precision.
    stats = (
        monthly_totals(facts, ["project_id"])
        .withColumn("above_lowest", y - F.min(y).over(Window.partitionBy("project_id")))
        .groupBy("project_id")
        .agg(
            count.cast("int").alias("month_count"),
            F.max("month").alias("last_month"),
            (F.sum(y).cast("double") / count).alias("mean"),
            (((F.max(x) + 1) * count - F.sum(x)) / count).alias("months_ahead"),
            (count * F.sum(x * y) - F.sum(x) * F.sum(y))
            .cast("double")
            .alias("spread_xy"),
            (count * F.sum(x * x) - F.sum(x) * F.sum(x))
            .cast("double")
            .alias("spread_x"),
            (count * count * F.var_pop("above_lowest")).alias("spread_y"),
        )
    )
    slope = F.try_divide("spread_xy", "spread_x")
    return stats.filter(F.col("month_count") >= min_months).select(
        "project_id",
        "month_count",
        "last_month",
        slope.alias("monthly_slope"),
        (F.col("mean") + slope * F.col("months_ahead")).alias("next_month_cost"),
        F.try_divide(slope * F.col("spread_xy"), "spread_y").alias("r_squared"),
    )


def project_cost_forecast(
    spark: SparkSession,
    source: Source,
    first_month: date = defaults.MONTH,
    horizon: int = 3,
) -> DataFrame:
    """Forecast `horizon` months for each project billed in the month before `first_month`.

    Trains only on invoices before `first_month`. Each forecast step uses the parameters with the
    lowest absolute error in a backtest over all projects and earlier months. `actual_cost` is the
    amount eventually billed, or 0 if nothing was billed.
    """
    facts = facts_between(
        open_tables(spark, source), None, shift_month(first_month, horizon - 1)
    )
    origin = F.col("month")
    features = _build_monthly_features(facts.filter(F.isnotnull("project_id")), horizon)
    features = materialize(features.filter(origin < shift_month(first_month, 0)))
    samples = features.select(
        "*", F.posexplode("outcomes").alias("ahead", "actual_cost")
    )
    target_month = F.add_months(origin, F.col("ahead") + 1)
    # Safe to broadcast: one row per forecast step.
    best_params = _select_best_params(
        samples.filter(target_month < shift_month(first_month, 0))
    )
    return (
        samples.filter(origin == shift_month(first_month, -1))
        .join(F.broadcast(best_params), "ahead", "left")
        .fillna(0.0, list(_PARAM_GRID))
        .select("project_id", target_month.alias("month"), "actual_cost", _forecast())
    )


def _build_monthly_features(facts: DataFrame, horizon: int) -> DataFrame:
    """Build point-in-time features and future cost labels per project and billed month."""
    window = Window.partitionBy("project_id").orderBy("time")

    def rolling_median(frame: WindowSpec) -> Column:
        return median_of_sorted(F.sort_array(F.collect_list("last").over(frame)))

    labels = (
        F.max("cost").over(window.rangeBetween(n, n)) for n in range(1, horizon + 1)
    )
    return (
        monthly_totals(facts, ["project_id"])
        .withColumns(
            {"time": month_number("month"), "last": F.col("cost").cast("double")}
        )
        .select(
            "project_id",
            "month",
            "last",
            rolling_median(window.rowsBetween(-2, 0)).alias("recent"),
            rolling_median(window.rangeBetween(1 - _YEAR, 0)).alias("yearly"),
            F.array(*map(or_zero, labels)).alias("outcomes"),
        )
    )


def _forecast() -> Column:
    baseline = F.col("recent")
    return (
        baseline * (1 + F.col("growth"))
        + F.col("recency") * (F.col("last") - baseline)
        + F.col("momentum") * (baseline - F.col("yearly"))
    ).alias("forecast_cost")


def _select_best_params(train_samples: DataFrame) -> DataFrame:
    trials = train_samples.withColumn("actual", F.col("actual_cost").cast("double"))
    for name, values in _PARAM_GRID.items():
        trials = trials.withColumn(name, F.explode(F.lit(list(values))))
    # Sum integer cents so the total is order-independent. Break ties by the smallest L1 norm.
    error = F.sum((F.abs(_forecast() - F.col("actual")) * 100).cast("bigint"))
    l1_norm = sum(F.abs(name) for name in _PARAM_GRID)
    return (
        trials.groupBy("ahead", *_PARAM_GRID)
        .agg(error.alias("error"))
        .groupBy("ahead")
        .agg(
            F.min(F.struct("error", l1_norm.alias("strength"), *_PARAM_GRID)).alias(
                "best"
            )
        )
        .select("ahead", *(f"best.{name}" for name in _PARAM_GRID))
    )
