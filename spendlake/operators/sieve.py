"""A Bloom filter that drops most non-matching rows before a join shuffles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is a single-hash bitmap, stored in at most this many rows of 64 bits each.
_ROWS = 1 << 21


def sifted(probe_df: DataFrame, build_df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the rows of `probe_df` whose `key_hash` occurs in `build_df`, plus false positives.

    The bitmap has a bounded size and is broadcast. The false positive rate grows with the number of
    keys in `build_df`: 1% at a million keys, and nearly 100% beyond a billion.
    """
    slot = F.pmod(F.shiftright(key_hash, 6), F.lit(_ROWS)).alias("_slot")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = build_df.groupBy(slot).agg(F.bit_or(mask).alias("_bits"))
    return (
        probe_df.select("*", slot)
        .join(F.broadcast(bitmap), "_slot")
        .filter(F.col("_bits").bitwiseAND(mask) != 0)
        .drop("_slot", "_bits")
    )
