"""Skew-aware ordered window operations: lag and running totals.

A window processes each series in a single task, which is fine without skew. Hot keys and global
orderings are instead range-partitioned into slices. Each slice is computed independently, and a
small table carries state across slice boundaries. That table has one row per slice and series, at
most three per shuffle partition, so it is safe to broadcast.

Null keys compare equal in all of these operations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.money import total
from spendlake.operators.joins import join_null_safe, lookup
from spendlake.operators.sizes import fits_one_task, shuffle_partitions
from spendlake.operators.skew import find_hot_keys
from spendlake.runtime.scratch import materialize
from spendlake.schemas import TOTAL

SortOrder = Sequence[Column | str]

_SLICE = "_slice"


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition rows into slices of similar size and add the slice id.

    Spark resamples the range bounds each time it plans them, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id. Hot keys compress so well that Spark would coalesce their slices."""
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), _SLICE)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `columns`, or null for a series' first row.

    `order_by` is sorted ascending and must be unique within a series.
    """
    values = F.struct(*columns)
    series_lag = F.lag(values).over(Window.partitionBy(*keys).orderBy(*order_by))
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.withColumn("previous", series_lag)

    sliced = _range_partition(df.filter(is_hot), [*keys, *order_by])
    slice_keys = [*keys, _SLICE]
    boundaries = (
        sliced.groupBy(*slice_keys)
        .agg(F.max_by(values, F.struct(*order_by)).alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_SLICE))
        )
    )
    slice_lag = F.lag(values).over(Window.partitionBy(*slice_keys).orderBy(*order_by))
    lagged = _repartition_by_slice(sliced).withColumn("previous", slice_lag)
    hot_rows = (
        join_null_safe(lagged, F.broadcast(boundaries), slice_keys)
        .withColumn("previous", F.coalesce("previous", "_last"))
        .drop(_SLICE, "_last")
    )
    return df.filter(~is_hot).withColumn("previous", series_lag).unionByName(hot_rows)


def with_previous_by_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    bucket_by: Sequence[Column],
) -> DataFrame:
    """Compute `with_previous` in one shuffle when hot series split naturally into small buckets.

    `bucket_by` is a coarser form of `order_by`, such as a date and an id range; neither may be
    null. Each bucket of a hot series is seeded with a temporary row holding the previous bucket's
    last values.
    """
    is_hot = find_hot_keys(df, keys)
    values = F.struct(*columns)
    if is_hot is None:
        series_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("previous", F.lag(values).over(series_window))

    bucket = {f"_run{i}": F.when(is_hot, expr) for i, expr in enumerate(bucket_by)}
    bucketed = df.withColumns(bucket)
    tails = bucketed.filter(is_hot).groupBy(*keys, *bucket)
    tails = materialize(tails.agg(F.max_by(values, F.struct(*order_by)).alias("_end")))
    seeds = with_previous(tails, keys, list(bucket), ["_end"]).select(
        *keys, *bucket, "previous.*"
    )
    bucket_window = Window.partitionBy(*keys, *bucket).orderBy(*order_by)
    return (
        bucketed.unionByName(
            seeds.filter(F.isnotnull("_end")), allowMissingColumns=True
        )
        .withColumn("previous", F.lag(F.coalesce("_end", values)).over(bucket_window))
        .filter(F.isnull("_end"))
        .drop("_end", *bucket)
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    """Add running sums of non-null expressions over each series, including the current row.

    `order_by` must be unique within a series. Without `keys`, the whole table is one series, which
    is range-partitioned unless it is known to be small.
    """
    if not keys and not fits_one_task(df):
        return _with_sliced_running_sums(df, keys, order_by, sums)
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return _with_window_running_sums(df, keys, order_by, sums)
    return _with_window_running_sums(
        df.filter(~is_hot), keys, order_by, sums
    ).unionByName(_with_sliced_running_sums(df.filter(is_hot), keys, order_by, sums))


def _with_window_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in sums.items()}
    )


def _with_sliced_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    sliced = _range_partition(df, [*keys, *order_by])
    slice_keys = [*keys, _SLICE]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_sums = F.struct(
        *(F.sum(name).over(preceding).alias(name) for name in sums)
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(*slice_keys, preceding_sums.alias("_in"))
    )
    local = _with_window_running_sums(
        _repartition_by_slice(sliced), slice_keys, order_by, sums
    )
    global_sums = {
        name: (F.col(name) + F.coalesce(f"_in.{name}", F.lit(0))).cast(
            local.schema[name].dataType
        )
        for name in sums
    }
    joined = join_null_safe(local, F.broadcast(offsets), slice_keys)
    return joined.withColumns(global_sums).drop(_SLICE, "_in")


def with_total_to_date(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    amount: str,
    output_col: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the running total of `amount` over each series, up to and including the row's date.

    Rows with the same date share a total, so hot keys need no range partitioning. They are
    pre-aggregated to one row per calendar date, and the running totals are joined back.
    """
    running_total = (
        F.sum(amount).over(Window.partitionBy(*keys).orderBy(date)).cast(TOTAL)
    )
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.withColumn(output_col, running_total)
    per_date = df.filter(is_hot).groupBy(*keys, date).agg(total(amount).alias(amount))
    totals = materialize(per_date.select(*keys, date, running_total.alias(output_col)))
    hot_rows = lookup(
        df.filter(is_hot), totals, [*keys, date], spread_by=spread_by, null_safe=True
    )
    return (
        df.filter(~is_hot).withColumn(output_col, running_total).unionByName(hot_rows)
    )
