"""Many-to-one joins against lookup tables with one row per join key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.sieve import sifted
from spendlake.operators.sizes import is_broadcastable, shuffle_partitions
from spendlake.operators.skew import find_hot_keys
from spendlake.runtime.scratch import materialize

_SALT = "_salt"

# Candidates per requested row that `top_matching` tries before falling back to joining all rows.
# Keep this small: every task sends its candidates to a single task.
_CANDIDATE_FACTOR = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Supports inner and left-sided joins."""
    right_names = {key: f"_right_{key}" for key in keys}
    on = [F.col(key).eqNullSafe(F.col(name)) for key, name in right_names.items()]
    return left.join(right.withColumnsRenamed(right_names), on, how).drop(
        *right_names.values()
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Join `df` to `table` (inner, left, left_semi or left_anti), salting hot keys to avoid skew.

    Spark broadcasts `table` if it is small enough. Otherwise it uses a shuffle join: hot-key rows
    are salted across all partitions by a hash of `spread_by` (columns that distinguish those
    rows), and the few matching `table` rows are replicated for each salt. The salt depends only on
    the data, so a retried task sends every row to the same partition.
    """
    keys = list(keys)
    is_hot = None if is_broadcastable(table) else find_hot_keys(df, keys)
    if is_hot is not None:
        num_salts = shuffle_partitions(df.sparkSession)
        row_salt = F.pmod(F.hash(*spread_by), F.lit(num_salts))
        all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        df = df.withColumn(_SALT, F.when(is_hot, row_salt).otherwise(0))
        table = table.withColumn(_SALT, F.explode(all_salts))
        keys.append(_SALT)
    joined = (
        join_null_safe(df, table, keys, how) if null_safe else df.join(table, keys, how)
    )
    return joined.drop(_SALT)


def top_matching(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    order_by: Sequence[Column | str],
    limit: int,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Return the top `limit` rows by `order_by` that have a match in every lookup table.

    `tables` maps each join key to its table. Large tables are joined only to the top rows that pass
    a Bloom filter on their keys, so `df` is computed once and not shuffled. If too few of those
    candidates match, this falls back to joining all rows that pass the filter.
    """

    def join_and_limit(candidates: DataFrame) -> DataFrame:
        for key, table in tables.items():
            candidates = lookup(candidates, table, [key], spread_by=spread_by)
        return candidates.orderBy(*order_by).limit(limit)

    if all(map(is_broadcastable, tables.values())):
        return join_and_limit(df)
    for key, table in tables.items():
        df = sifted(df, table, F.xxhash64(key))
    max_candidates = limit * _CANDIDATE_FACTOR
    top_candidates = materialize(df.orderBy(*order_by).limit(max_candidates))
    matches = materialize(join_and_limit(top_candidates))
    if matches.count() == limit or top_candidates.count() < max_candidates:
        return matches.orderBy(*order_by).limit(limit)
    return join_and_limit(materialize(df))
