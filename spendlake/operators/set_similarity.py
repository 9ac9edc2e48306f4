"""Exact set similarity self-join that avoids comparing all pairs.

Identical sets are deduplicated first and expanded again only in the output. Other candidates come
from an extended prefix filter: with items globally ordered by ascending frequency, similar sets
must share several prefix items. Each set emits signatures (combinations of four prefix items), and
only sets that share a signature are compared. There are no false negatives, and false positives are
few because four rare items seldom co-occur, even in a small catalog where each is in many sets.

Large sets would emit too many combinations, so their items are hashed into classes and combined
only within a class. The prefix is extended until four shared items must fall into the same class.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import integer_divide
from spendlake.functions.predicates import evaluate_once
from spendlake.operators.groups import with_group_aggregates
from spendlake.operators.joins import lookup
from spendlake.runtime.scratch import materialize

_SIGNATURE_ITEMS = 4
_ITEMS_PER_CLASS = 8

# Self-joined groups are split into tiles of about this many rows, each with its own join key.
_TILE_ROWS = 1000


def similar_sets(
    memberships: DataFrame, min_similarity: Fraction, min_size: int
) -> DataFrame:
    """Return all owner pairs whose item sets have a Jaccard similarity >= `min_similarity`.

    `memberships` has non-null owner and item columns and may contain duplicates. Items must come
    from a bounded catalog, since each set is collected into an array. Sets smaller than `min_size`
    are excluded. The result has owner_a, owner_b (owner_a < owner_b), shared_items and similarity.
    """
    if not Fraction(1, 2) <= min_similarity <= 1 or min_size < 1:
        raise ValueError(
            "min_similarity must be from 0.5 to 1, and min_size at least 1."
        )
    sets = _build_ordered_sets(memberships).filter(F.size("items") >= min_size)
    owners = with_group_aggregates(
        sets, ["items"], {"set": F.min("owner"), "copies": F.count("*")}
    )
    owners = materialize(
        _assign_tiles(owners, "owner", F.col("copies")).withColumn(
            "items", F.when(F.col("owner") == F.col("set"), F.col("items"))
        )
    )
    unique_sets = owners.filter(F.isnotnull("items")).select(
        "set", "items", "copies", "tiles"
    )
    self_pairs = unique_sets.filter(F.col("copies") > 1).select("set", "set")
    candidates = _find_candidate_pairs(unique_sets, min_similarity, min_size).union(
        self_pairs
    )

    shared = F.col("shared_items")
    intersection_size = F.size(F.array_intersect("items_a", "items_b")).cast("bigint")
    union_size = F.size("items_a") + F.size("items_b") - shared
    pairs = (
        candidates.join(_suffix_columns(unique_sets, "a"), "set_a")
        .join(_suffix_columns(unique_sets, "b"), "set_b")
        .withColumn("shared_items", evaluate_once(intersection_size))
        .filter(shared >= _ceil_fraction(union_size, min_similarity))
        .withColumn("similarity", shared / union_size)
    )
    for side in ("a", "b"):
        members = _suffix_columns(owners.select("set", "tile", "owner"), side)
        pairs = pairs.withColumn(f"tile_{side}", _explode_tiles(F.col(f"tiles_{side}")))
        pairs = pairs.join(members, [f"set_{side}", f"tile_{side}"])
    cols = ("owner_a", "owner_b")
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("owner_a") < F.col("owner_b"))
    ).select(
        F.least(*cols).alias(cols[0]),
        F.greatest(*cols).alias(cols[1]),
        shared,
        "similarity",
    )


def _build_ordered_sets(memberships: DataFrame) -> DataFrame:
    deduplicated = materialize(memberships.select("owner", "item").distinct())
    item_counts = materialize(deduplicated.groupBy("item").count())
    items_by_frequency = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    return (
        lookup(deduplicated, item_counts, ["item"], spread_by=["owner"])
        .groupBy("owner")
        .agg(items_by_frequency.alias("items"))
    )


def _find_candidate_pairs(
    sets: DataFrame, min_similarity: Fraction, min_size: int
) -> DataFrame:
    """Return the (set_a, set_b) pairs that share a signature and pass the size filter."""
    signatures = _compute_signatures(sets, min_similarity, min_size)
    counted = with_group_aggregates(signatures, ["signature"], {"sets": F.count("*")})
    shared_signatures = _assign_tiles(
        counted.filter(F.col("sets") > 1), "set", F.col("sets")
    )
    left = _suffix_columns(shared_signatures, "a")
    right = _suffix_columns(
        shared_signatures.withColumn("tile", _explode_tiles(F.col("tiles"))), "b"
    )
    size_cols = ("size_a", "size_b")
    return (
        left.join(
            right,
            [F.col(f"{key}_a") == F.col(f"{key}_b") for key in ("signature", "tile")],
        )
        .filter(F.col("set_a") < F.col("set_b"))
        .filter(
            F.least(*size_cols)
            >= _ceil_fraction(F.greatest(*size_cols), min_similarity)
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _compute_signatures(
    sets: DataFrame, min_similarity: Fraction, min_size: int
) -> DataFrame:
    signature_length = min(_SIGNATURE_ITEMS, ceil(min_similarity * min_size))
    size = F.col("size")
    num_classes = F.col("classes")
    remaining = F.col("rest")
    min_overlap = _ceil_fraction(size, min_similarity)

    def hash_class(item: Column) -> Column:
        return F.pmod(F.hash(item), num_classes)

    # A pair matches on its smaller set's class count, so also cover the smallest possible match.
    class_counts = F.array_distinct(
        F.array(_class_count(size), _class_count(min_overlap))
    )
    prefix_length = size - min_overlap + (signature_length - 1) * num_classes + 1
    signatures = (
        sets.withColumn("size", F.size("items"))
        .withColumn("classes", F.explode(class_counts))
        .withColumn("rest", F.slice("items", 1, prefix_length.cast("int")))
        .withColumn("signature", F.xxhash64(num_classes))
    )
    for step in range(signature_length):
        suffix = F.slice(remaining, F.col("position") + 2, F.size(remaining))
        if step == 0:
            suffix = F.filter(
                suffix, lambda other: hash_class(other) == hash_class(F.col("item"))
            )
        signatures = signatures.select(
            "*", F.posexplode(remaining).alias("position", "item")
        ).select(
            "set",
            size,
            num_classes,
            suffix.alias("rest"),
            F.xxhash64("signature", "item").alias("signature"),
        )
    return signatures.select("set", size, "signature")


def _class_count(size: Column) -> Column:
    """Return the largest power-of-two class count averaging >= _ITEMS_PER_CLASS items, or 1."""
    exponent = F.length(F.bin(integer_divide(size, F.lit(_ITEMS_PER_CLASS)))) - 1
    return F.pow(2, exponent).cast("int")


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ceil(count * fraction) using exact integer arithmetic."""
    numerator, denominator = fraction.as_integer_ratio()
    return integer_divide(count * numerator + denominator - 1, F.lit(denominator))


def _assign_tiles(df: DataFrame, id_col: str, group_size: Column) -> DataFrame:
    num_tiles = F.ceil(group_size / _TILE_ROWS)
    return df.withColumns(
        {"tiles": num_tiles, "tile": F.pmod(F.xxhash64(id_col), num_tiles)}
    )


def _explode_tiles(tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1))


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*(f"{column}_{side}" for column in df.columns))
