"""SKU unit price analysis. Each usage unit, including null, is grouped separately."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendlake.functions.money import (
    from_cents,
    safe_divide,
    rounded_quotient,
    to_cents,
    total,
    sum_where,
)
from spendlake.functions.months import invoice_month, shift_month
from spendlake.functions.predicates import is_metered
from spendlake.operators.clipping import clip_outliers
from spendlake.reports import defaults
from spendlake.sources import Source, facts_between, open_tables

_ITEM_KEY = ("sku_id", "usage_unit")
_EFFECT_TYPE = DecimalType(38, 2)

# Prices are compared in millionths of a currency unit (micros).
_PRICE_SCALE_FACTOR = 10**6


def sku_unit_price_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each SKU's monthly unit price with that of its previous month with usage."""
    item_window = Window.partitionBy(*_ITEM_KEY).orderBy("month")
    return (
        open_tables(spark, source)["cost_facts"]
        .filter(is_metered())
        .groupBy(*_ITEM_KEY, invoice_month())
        .agg(
            total("usage_amount").alias("total_usage"),
            total("cost").alias("total_cost"),
        )
        .withColumn(
            "unit_price", safe_divide(F.col("total_cost"), F.col("total_usage"))
        )
        .withColumn("previous_unit_price", F.lag("unit_price").over(item_window))
        .withColumn("price_ratio", F.try_divide("unit_price", "previous_unit_price"))
    )


def cost_change_drivers(
    spark: SparkSession, source: Source, month: date = defaults.MONTH
) -> DataFrame:
    """Decompose each SKU's month-over-month cost change into volume and price effects.

    volume_effect is the change in usage at the old price, or the whole change if either month has
    no usage. price_effect is the remainder, so the two sum exactly to the cost change.
    """
    is_current_month = F.col("invoice_date") >= shift_month(month, 0)
    item_totals = (
        facts_between(open_tables(spark, source), shift_month(month, -1), month)
        .filter(is_metered())
        .groupBy(*_ITEM_KEY)
        .agg(
            sum_where(~is_current_month, "usage_amount").alias("old_usage"),
            sum_where(is_current_month, "usage_amount").alias("new_usage"),
            sum_where(~is_current_month).alias("old_cost"),
            sum_where(is_current_month).alias("new_cost"),
        )
    )
    old_usage = F.col("old_usage")
    new_usage = F.col("new_usage")
    cost_change = F.col("new_cost") - F.col("old_cost")
    volume_effect_cents = rounded_quotient(
        to_cents(new_usage - old_usage) * to_cents(F.col("old_cost")),
        to_cents(old_usage),
    )
    volume_effect = F.when(
        (old_usage > 0) & (new_usage > 0), from_cents(volume_effect_cents, _EFFECT_TYPE)
    ).otherwise(cost_change.cast(_EFFECT_TYPE))
    return item_totals.withColumn("volume_effect", volume_effect).withColumn(
        "price_effect", (cost_change - F.col("volume_effect")).cast(_EFFECT_TYPE)
    )


def robust_unit_price(
    spark: SparkSession, source: Source, sigmas: int = 3, max_passes: int = 10
) -> DataFrame:
    """Compute each SKU's mean unit price after removing outliers by sigma clipping.

    Prices more than `sigmas` standard deviations from the mean are removed iteratively, until no
    outliers remain or `max_passes` is reached.
    """
    charges = open_tables(spark, source)["cost_facts"].filter(
        is_metered() & (F.col("cost") > 0)
    )
    # Widen the cost so the quotient has enough precision to round correctly for any two amounts.
    price_micros = (
        F.round(F.col("cost").cast("decimal(21,8)") / F.col("usage_amount"), 6)
        * _PRICE_SCALE_FACTOR
    )
    clipped = clip_outliers(
        charges, _ITEM_KEY, price_micros, sigmas=sigmas, max_passes=max_passes
    )

    def from_micros(micros: Column) -> Column:
        return micros.cast("double") / _PRICE_SCALE_FACTOR

    return clipped.select(
        *_ITEM_KEY,
        F.col("kept").alias("kept_rows"),
        (F.col("rows") - F.col("kept")).alias("removed_rows"),
        F.col("passes").alias("rounds"),
        from_micros(safe_divide(F.col("kept_sum"), F.col("kept"))).alias(
            "normal_price"
        ),
        from_micros(F.col("lowest")).alias("lowest_price"),
        from_micros(F.col("highest")).alias("highest_price"),
    )
