"""Estimate the expected cost of each invoice line from its usage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import safe_divide, total
from spendlake.functions.months import invoice_month, shift_month
from spendlake.functions.predicates import is_metered
from spendlake.operators.joins import lookup
from spendlake.reports import defaults
from spendlake.runtime.scratch import materialize_all
from spendlake.sources import Source, open_tables

# List price levels in fallback order, most specific first. Each line uses the first match.
_LIST_PRICE_LEVELS = {
    "unit": ("sku_id", "usage_unit"),
    "sku": ("sku_id",),
    "service": ("service_id",),
}
_PROJECT_PRICE_KEY = ("project_id", "sku_id", "usage_unit")
_MEASURES = ("usage_amount", "cost")

# Below this cost, rounding to cents makes a price too imprecise to override the SKU-level price.
_MIN_EVIDENCE = 1

# Maximum relative deviation from the list price attributable to project-specific pricing.
_MAX_PROJECT_PRICE_DEVIATION = 0.25


def expected_charge_model(
    spark: SparkSession,
    source: Source,
    first_month: date = defaults.MONTH,
    price_months: int = 3,
    own_price_months: int = 6,
) -> DataFrame:
    """Estimate metered charges from `first_month` onward using prices from earlier invoices.

    The expected price is the project's recent price for the SKU, clipped to a band around the list
    price so that persistent overcharges are still detected. New SKUs fall back to the service-level
    price. A large `excess_cost` flags a line to review with the provider.

    Each price is the median of the last `price_months` billed months. Project-specific prices
    expire after `own_price_months` calendar months.
    """
    lines = open_tables(spark, source)["cost_facts"].filter(
        is_metered() & (F.col("cost") > 0)
    )
    invoice_date = F.col("invoice_date")
    cutoff = shift_month(first_month, 0)
    history = lines.filter(invoice_date < cutoff).withColumn("month", invoice_month())
    recent = history.filter(
        invoice_date >= shift_month(cutoff, -own_price_months)
    ).groupBy(*_PROJECT_PRICE_KEY, "month")
    list_prices, project_prices = materialize_all(
        _estimate_list_prices(history, price_months),
        _compute_recent_prices(
            recent.agg(*_sum_measures()), _PROJECT_PRICE_KEY, price_months
        ),
    )

    priced = lines.filter(invoice_date >= cutoff).select(
        "cost_id", *_PROJECT_PRICE_KEY, "service_id", *_MEASURES
    )
    is_reliable = F.col("evidence") >= _MIN_EVIDENCE
    for level, keys in _LIST_PRICE_LEVELS.items():
        prices = list_prices.filter(F.col("level") == level)
        if level == "unit":
            prices = prices.filter(is_reliable)
        priced = _with_price(priced, prices, keys, level)
    priced = _with_price(
        priced, project_prices.filter(is_reliable), _PROJECT_PRICE_KEY, "own"
    )

    global_price = list_prices.filter(F.col("level") == "all").select("price").scalar()
    list_price = F.coalesce(*_LIST_PRICE_LEVELS, global_price, F.lit(0.0))
    expected_price = F.least(
        F.greatest(
            F.coalesce("own", list_price),
            list_price * (1 - _MAX_PROJECT_PRICE_DEVIATION),
        ),
        list_price * (1 + _MAX_PROJECT_PRICE_DEVIATION),
    )
    return priced.select(
        "cost_id",
        "cost",
        (F.col("usage_amount") * expected_price).alias("expected_cost"),
    ).withColumn("excess_cost", F.col("cost") - F.col("expected_cost"))


def _sum_measures() -> list[Column]:
    return [total(measure).alias(measure) for measure in _MEASURES]


def _estimate_list_prices(history: DataFrame, n_months: int) -> DataFrame:
    """Estimate list prices for every level in one table, with the global price as level `all`."""
    keys = ["service_id", "sku_id", "usage_unit"]
    level = (
        F.when(F.grouping("usage_unit") == 0, "unit")
        .when(F.grouping("sku_id") == 0, "sku")
        .when(F.grouping("service_id") == 0, "service")
        .otherwise("all")
    )
    sets = [[*level_keys, "month"] for level_keys in (*_LIST_PRICE_LEVELS.values(), ())]
    pre_agg = history.groupBy(*keys, "month").agg(*_sum_measures())
    monthly = pre_agg.groupingSets(sets, *keys, "month").agg(
        level.alias("level"), *_sum_measures()
    )
    return _compute_recent_prices(monthly, ["level", *keys], n_months)


def _compute_recent_prices(
    monthly: DataFrame, keys: Sequence[str], n_months: int
) -> DataFrame:
    """Return each key's median price over its last `n_months` billed months.

    `monthly` must have one row per key and month. `evidence` is the median month's cost. The median
    is robust to a single overcharged month; with two months, the lower price is used.
    """
    price = safe_divide(F.col("cost"), F.col("usage_amount")).alias("price")
    observation = F.struct(price, F.col("cost").alias("evidence")).alias("paid")
    latest_first = F.sort_array(
        F.collect_list(F.struct("month", observation)), asc=False
    )["paid"]
    recent = F.sort_array(F.slice(latest_first, 1, n_months))
    return (
        monthly.groupBy(*keys)
        .agg(recent.alias("recent"))
        .select(
            *keys,
            F.get("recent", F.shiftright(F.size("recent") - 1, 1)).alias("median")
        )
        .select(*keys, "median.*")
    )


def _with_price(
    lines: DataFrame, prices: DataFrame, keys: Sequence[str], alias: str
) -> DataFrame:
    price_lookup = prices.select(*keys, F.col("price").alias(alias))
    return lookup(
        lines, price_lookup, keys, "left", spread_by=["cost_id"], null_safe=True
    )
