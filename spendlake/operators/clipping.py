"""Sigma clipping: iteratively remove outliers that lie far from their group's mean.

Values are integers and all sums are exact, so results are deterministic even at the clip bounds.
The retained values of a group always form one contiguous range. Each pass runs one aggregation
over the groups that have not converged, and the Python UDF receives only one row per group.
"""

from collections.abc import Sequence
from decimal import Decimal
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import integer_divide
from spendlake.operators.joins import join_null_safe, lookup, union_all
from spendlake.runtime.scratch import materialize
from spendlake.runtime.workers import pickle_module_by_value

pickle_module_by_value(__name__)

# Values are below 10**22. Split them into high and low digits to avoid overflow when squaring.
_SPLIT_BASE = 10**11
_VALUE_TYPE = "decimal(22,0)"


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value: Column, *, sigmas: int, max_passes: int
) -> DataFrame:
    """Return per-group stats: rows before clipping, then kept, passes, kept_sum, lowest, highest.

    Each pass removes values more than `sigmas` population standard deviations from the mean of the
    remaining values. `passes` counts only passes that removed a value. Null keys compare equal.
    """
    value_counts = materialize(
        df.groupBy(*keys, value.cast(_VALUE_TYPE).alias("value")).agg(
            F.count("*").alias("rows")
        )
    )

    @F.udf("low decimal(38,0), high decimal(38,0)", useArrow=True)
    def bounds_udf(count: int, total: Decimal, *term_sums: Decimal) -> tuple:
        upper, cross, lower = map(int, term_sums)
        sum_squares = (upper * _SPLIT_BASE + 2 * cross) * _SPLIT_BASE + lower
        return tuple(
            map(Decimal, _compute_clip_bounds(count, int(total), sum_squares, sigmas))
        )

    value, weight = F.col("value"), F.col("rows")
    upper = integer_divide(value, F.lit(_SPLIT_BASE)).cast(_VALUE_TYPE)
    lower = value % _SPLIT_BASE
    terms = {"upper": upper * upper, "mixed": upper * lower, "lower": lower * lower}
    low = F.greatest("lowest", "limits.low")
    high = F.least("highest", "limits.high")
    has_outliers = (low > F.col("lowest")) | (high < F.col("highest"))

    final_stats, retained = [], value_counts
    for passes in range(max_passes + 1):
        sums = retained.groupBy(*keys).agg(
            F.sum(weight).alias("kept"),
            F.lit(passes).alias("passes"),
            F.sum(value * weight).alias("kept_sum"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            *(F.sum(term * weight).alias(name) for name, term in terms.items()),
        )
        stats = materialize(
            sums.withColumn("limits", bounds_udf("kept", "kept_sum", *terms))
        )
        bounds = stats.filter(has_outliers).select(
            *keys, low.alias("low"), high.alias("high")
        )
        if passes == max_passes or bounds.isEmpty():
            final_stats.append(stats)
            break
        final_stats.append(stats.filter(~has_outliers))
        retained = lookup(
            value_counts, bounds, keys, spread_by=["value"], null_safe=True
        ).filter(value.between(F.col("low"), F.col("high")))
    group_sizes = value_counts.groupBy(*keys).agg(F.sum(weight).alias("rows"))
    return join_null_safe(
        group_sizes, union_all(final_stats).drop("limits", *terms), keys
    )


def _compute_clip_bounds(
    count: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the smallest and largest integers within `sigmas` standard deviations of the mean."""
    scaled_margin = isqrt(sigmas**2 * (count * sum_squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count
