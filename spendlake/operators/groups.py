"""Deduplication by key and skew-aware group aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.joins import join_null_safe
from spendlake.operators.skew import find_hot_keys


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by `order_by`. Null keys compare equal.

    Uses an aggregation, so each task shuffles only one row per key regardless of skew.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    first_rows = df.groupBy(*keys).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys compare equal.

    Non-skewed keys use a window and one shuffle. Hot keys are aggregated separately and joined
    back by broadcast, so their rows are never shuffled.
    """
    window = Window.partitionBy(*keys)
    window_exprs = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.withColumns(window_exprs)
    hot_rows = df.filter(is_hot)
    # Safe to broadcast: one row per hot key, and at most two hot keys per shuffle partition.
    hot_aggs = hot_rows.groupBy(*keys).agg(
        *(a.alias(name) for name, a in aggregates.items())
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(join_null_safe(hot_rows, F.broadcast(hot_aggs), keys))
    )
