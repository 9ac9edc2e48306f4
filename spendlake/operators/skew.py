"""Hot key detection for skewed data. It affects execution plans only, never results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.sizes import fits_one_task, rows_per_task, shuffle_partitions

# The sampling fraction is chosen to yield about this many rows for the smallest hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if a sample shows it filling half of an average shuffle partition, so there are
    at most twice as many hot keys as partitions. Null is treated as a regular key. The predicate
    tests a hash of the key, so it never splits the rows of one key and never evaluates to null.
    """
    if fits_one_task(df):
        return None
    spark = df.sparkSession
    min_rows = rows_per_task(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    key_hash = F.xxhash64(*keys)
    sample = df.select(*keys).sample(fraction=fraction, seed=0)
    max_hot_keys = 2 * shuffle_partitions(spark)
    # The rollup row with a null hash is the grand total, so one scan returns it and the top keys.
    counts = sample.select(key_hash.alias("key_hash")).rollup("key_hash").count()
    top_counts = dict(
        counts.orderBy(F.desc("count"), "key_hash").limit(max_hot_keys + 1).collect()
    )
    threshold = max(top_counts.pop(None, 0) / max_hot_keys, min_rows * fraction)
    hot_hashes = [key for key, count in top_counts.items() if count >= threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None
