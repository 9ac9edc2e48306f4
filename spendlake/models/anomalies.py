"""Detect anomalies in monthly project spend and attribute each to a likely cause.

Each month is scored on three deviations from prior months, all measured as monetary amounts:

level: cost differs from the project's trend, adjusted for seasonality across all projects.
price: usage cost more or less than it would have at the project's historical prices.
mix:   charges shifted between services.

Each deviation is normalized by the project's typical deviation, so stable projects are flagged more
readily than volatile ones. Every month from a project's first to the table's last is scored. First
months are compared with those of other projects, and idle months count as zero cost. Facts are
pre-aggregated by SKU and month, so window sizes are bounded by the number of SKUs and months.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spendlake.functions.arrays import median_of_sorted
from spendlake.functions.money import or_zero, total, sum_where
from spendlake.functions.months import invoice_month, month_number
from spendlake.functions.predicates import is_metered
from spendlake.runtime.scratch import materialize
from spendlake.schemas import DIMENSIONS, DIMENSION_KEYS
from spendlake.sources import Source, open_tables

_LOOKBACK_MONTHS = 6

# Shorter histories get a proportionally higher noise floor.
_RELIABLE_HISTORY_MONTHS = 3

# Clip each project's contribution to the seasonal factor to within this distance of 1.
_MAX_SEASONAL_SWING = 0.5

# Noise floor: a deviation of this amount plus this share of cost is normal for any project.
_USUAL_AMOUNT = 10.0
_USUAL_SHARE = 0.05

_PROJECT_MONTH_KEY = ["project_id", "month"]


def cost_anomaly_ranking(
    spark: SparkSession, source: Source, limit: int = 100
) -> DataFrame:
    """Return the top `limit` project months by descending anomaly score, with likely causes.

    `score` is the deviation as a multiple of the project's typical deviation. `likely_cause` is the
    largest driver of the change from the baseline: usage, price, credits, fees, new_spend or
    stopped_spend. `cause_cost` is the amount attributed to it, and the service and SKU identify its
    top contributor. The baseline is the previous six billed months, regardless of their age.
    """
    tables = open_tables(spark, source)
    facts = tables["cost_facts"].filter(F.isnotnull("project_id"))
    sort_cols = [F.desc("score"), *_PROJECT_MONTH_KEY]
    months = materialize(_aggregate_project_months(_aggregate_sku_months(facts)))
    top = materialize(
        _score_months(_fill_missing_months(months)).orderBy(*sort_cols).limit(limit)
    )
    # Safe to broadcast: `top` has at most `limit` rows, and so at most `limit` projects.
    top_facts = facts.join(F.broadcast(top), "project_id", "left_semi")
    ranking = top.join(
        _find_likely_causes(_aggregate_sku_months(top_facts), top),
        _PROJECT_MONTH_KEY,
        "left",
    )
    for dimension in DIMENSIONS:
        names = tables[dimension.table].select(dimension.key, dimension.name)
        if dimension.key in top.columns:
            names = names.join(F.broadcast(top), dimension.key, "left_semi")
        ranking = ranking.join(names, dimension.key, "left")
    return ranking.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
        *("project_id", "project_name", "month", "cost", "expected_cost", "score"),
        *(
            "likely_cause",
            "cause_cost",
            "service_id",
            "service_name",
            "sku_id",
            "sku_name",
        ),
    ).orderBy("position")


def _aggregate_sku_months(facts: DataFrame) -> DataFrame:
    measures = {
        "charges": sum_where(F.col("cost") > 0),
        "credits": sum_where(F.isnotnull("credit_type")),
        "metered": sum_where(is_metered()),
        "usage": sum_where(is_metered(), "usage_amount"),
    }
    return facts.groupBy(*DIMENSION_KEYS, invoice_month()).agg(
        total("cost").alias("cost"),
        *(expr.cast("double").alias(n) for n, expr in measures.items()),
    )


def _month_range_window(
    *keys: str, first: int = -_LOOKBACK_MONTHS, last: int = -1
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("time").rangeBetween(first, last)


def _aggregate_project_months(sku_months: DataFrame) -> DataFrame:
    """Compute cost, price deviation and mix deviation per project and billed month."""
    past_price = F.try_divide(
        *(
            F.sum(name).over(_month_range_window(*DIMENSION_KEYS))
            for name in ("metered", "usage")
        )
    )
    # Repartition by project once so the following windows and aggregations share one shuffle.
    service_months = (
        sku_months.repartition("project_id")
        .withColumn("time", month_number("month"))
        .withColumn("price", F.col("metered") - F.col("usage") * past_price)
        .groupBy("project_id", "service_id", "month", "time")
        .agg(
            total("cost").alias("cost"),
            *(F.sum(n).alias(n) for n in ("charges", "price")),
        )
    )
    charges = F.sum("charges")
    past_share = F.try_divide(
        charges.over(_month_range_window("project_id", "service_id")),
        charges.over(_month_range_window("project_id")),
    )
    expected = F.coalesce(past_share, F.lit(0.0)) * charges.over(
        _month_range_window("project_id", first=0, last=0)
    )
    deviations = (F.round(F.sum(name), 2).alias(name) for name in ("price", "mix"))
    return (
        service_months.withColumn(
            "mix", F.greatest(F.col("charges") - expected, F.lit(0.0))
        )
        .groupBy(*_PROJECT_MONTH_KEY, "time")
        .agg(total("cost").alias("cost"), *deviations)
    )


def _fill_missing_months(billed: DataFrame) -> DataFrame:
    """Fill gaps after each project's first month and add the `history` of prior billed months."""
    window = Window.partitionBy("project_id").orderBy("time")
    history = F.collect_list(
        F.struct("month", F.col("cost").cast("double").alias("cost"))
    )
    end = F.coalesce(
        F.lead("time").over(window), billed.agg(F.max("time") + 1).scalar()
    )
    is_billed = F.col("idle") == 0
    return (
        billed.select(
            "*",
            history.over(window.rowsBetween(-_LOOKBACK_MONTHS, -1)).alias("before"),
            history.over(window.rowsBetween(1 - _LOOKBACK_MONTHS, 0)).alias("through"),
            (end - F.col("time") - 1).alias("gap"),
        )
        .withColumn("idle", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "project_id",
            "idle",
            F.add_months("month", F.col("idle")).alias("month"),
            F.when(is_billed, F.col("before"))
            .otherwise(F.col("through"))
            .alias("history"),
            or_zero(F.when(is_billed, F.col("cost"))).alias("cost"),
            *(F.when(is_billed, F.col(name)).alias(name) for name in ("price", "mix")),
        )
    )


def _estimate_trend(costs: Column) -> Column:
    """Return the median of the last three months plus half its change from the first three."""
    late_start = F.greatest(F.size(costs) - (_RELIABLE_HISTORY_MONTHS - 1), F.lit(1))
    early_median, late_median = (
        median_of_sorted(F.sort_array(F.slice(costs, start, _RELIABLE_HISTORY_MONTHS)))
        for start in (1, late_start)
    )
    return late_median + (late_median - early_median) / 2


def _score_months(months: DataFrame) -> DataFrame:
    months = months.withColumns(
        {
            "month_of_year": F.month("month"),
            "history_months": F.size("history"),
            "since": F.least("month", F.array_min("history.month")),
            # Expect zero cost if the project was also idle in the previous month.
            "trend": F.when(F.col("idle") > 1, 0.0).otherwise(
                _estimate_trend(F.col("history.cost"))
            ),
        }
    )
    swing = F.col("cost") / F.col("trend") - 1
    clipped = F.least(
        F.greatest(swing, F.lit(-_MAX_SEASONAL_SWING)), F.lit(_MAX_SEASONAL_SWING)
    )
    # At most 12 rows. Rounding to whole percent keeps cardinality low, so an exact median is cheap.
    seasonal_factors = (
        months.filter((F.col("idle") == 0) & (F.col("trend") > _USUAL_AMOUNT))
        .groupBy("month_of_year")
        .agg((1 + F.median(F.round(clipped, 2))).alias("season"))
    )

    # Projects billed in the table's first month may predate the data, so that cost is expected.
    is_first = F.col("history_months") == 0
    cost = F.col("cost").cast("double")
    is_new_project = is_first & (F.col("month") > months.agg(F.min("month")).scalar())
    magnitude = F.pow(F.lit(10), F.round(F.log10(F.abs(cost) + 1), 2)) - 1
    initial_quantiles = (
        months.filter(is_first).agg(F.percentile(magnitude, [0.5, 0.9])).scalar()
    )
    seasonal = F.col("trend") * F.coalesce("season", F.lit(1.0))
    expected = (
        F.when(is_new_project, initial_quantiles[0])
        .when(is_first, cost)
        .otherwise(seasonal)
    )
    deviations = {"level": cost - F.col("expected_cost")} | {
        name: F.coalesce(F.when(~is_first, F.col(name)), F.lit(0.0))
        for name in ("price", "mix")
    }

    # Scale by the smaller of actual and expected cost so a 10x drop scores like a 10x increase.
    noise_floor = _USUAL_AMOUNT + _USUAL_SHARE * F.least(
        F.abs(cost), F.abs("expected_cost")
    )
    penalty = F.greatest(
        F.try_divide(F.lit(_RELIABLE_HISTORY_MONTHS), "history_months"), F.lit(1)
    )
    trailing_year = (
        Window.partitionBy("project_id").orderBy("month").rowsBetween(-12, -1)
    )

    def normalize(name: str) -> Column:
        median_abs = median_of_sorted(
            F.sort_array(F.collect_list(F.abs(name)).over(trailing_year))
        )
        return F.col(name) / (
            F.coalesce(median_abs, F.col("large_start")) + noise_floor * penalty
        )

    return (
        months.join(F.broadcast(seasonal_factors), "month_of_year", "left")
        .withColumns({"expected_cost": expected, "large_start": initial_quantiles[1]})
        .withColumns(deviations)
        .withColumn("score", F.sqrt(sum(normalize(name) ** 2 for name in deviations)))
        .select(
            *_PROJECT_MONTH_KEY,
            "cost",
            "expected_cost",
            "score",
            "history_months",
            "since",
        )
    )


def _find_likely_causes(sku_months: DataFrame, top: DataFrame) -> DataFrame:
    """Find the cause and SKU contributing most to each month's change from its historical mean."""
    lag = month_number("month") - month_number("billed")
    measures = ("cost", "credits", "metered", "usage")
    comparison = (
        sku_months.withColumnRenamed("month", "billed")
        .join(
            F.broadcast(top.select(*_PROJECT_MONTH_KEY, "history_months", "since")),
            "project_id",
        )
        .filter(F.col("billed").between(F.col("since"), F.col("month")))
        .groupBy(*DIMENSION_KEYS, "month", "history_months")
        .agg(
            *(
                F.sum(F.when(lag == 0, F.col(m).cast("double"))).alias(f"now_{m}")
                for m in measures
            ),
            *(
                F.sum(F.when(lag > 0, F.col(m).cast("double"))).alias(f"past_{m}")
                for m in measures
            ),
        )
    )
    current = {name: F.col(f"now_{name}") for name in measures}
    mean = {name: F.try_divide(f"past_{name}", "history_months") for name in measures}
    delta = {name: current[name] - mean[name] for name in measures}
    price = current["metered"] - current["usage"] * F.try_divide(
        mean["metered"], mean["usage"]
    )
    effects = {
        "usage": delta["metered"] - F.coalesce(price, F.lit(0.0)),
        "price": price,
        "credits": delta["credits"],
        "fees": delta["cost"] - delta["metered"] - delta["credits"],
        "new_spend": F.when(mean["cost"].isNull(), current["cost"]),
        "stopped_spend": F.when(current["cost"].isNull(), -mean["cost"]),
    }
    effect_cols = (
        effect.cast("decimal(25,2)").alias(cause) for cause, effect in effects.items()
    )
    by_cause = (
        comparison.select(*DIMENSION_KEYS, "month", *effect_cols)
        .unpivot([*DIMENSION_KEYS, "month"], list(effects), "likely_cause", "effect")
        .filter(F.isnotnull("effect"))
        .groupBy(*_PROJECT_MONTH_KEY, "likely_cause")
        .agg(
            total("effect").alias("cause_cost"),
            F.max(F.struct(F.abs("effect"), "service_id", "sku_id")).alias("item"),
        )
    )
    detail_cols = ("likely_cause", "cause_cost", "item.service_id", "item.sku_id")
    top_cause = F.max(F.struct(F.abs("cause_cost").alias("size"), *detail_cols))
    causes = by_cause.groupBy(*_PROJECT_MONTH_KEY).agg(top_cause.alias("cause"))
    return causes.select(*_PROJECT_MONTH_KEY, "cause.*").drop("size")
