"""Prune near-duplicate candidates in oversized LSH buckets without pairwise comparisons.

Texts that share a template or a long passage hash to the same buckets, even when each has enough
unique text not to be a duplicate. A shingle that occurs in only one group cannot be in any
intersection between groups. Counting those shingles takes linear time and gives an upper bound on
a text's similarity to all other groups at once. The bound is safe: it never prunes a true match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendlake.llm.minhash import MinHash
from spendlake.operators.joins import lookup
from spendlake.runtime.scratch import materialize, materialize_with_cleanup

BUCKET_KEY = ["bucket", "band"]


def find_prunable_members(
    members_df: DataFrame, texts_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the rows of `members_df` whose node cannot match any other group in that bucket.

    `members_df` must contain complete buckets, with columns `bucket`, `band`, `node` and `group`.
    `texts_df` maps each `node` to its `text`.
    """
    member_texts_df = texts_df.join(
        members_df.select("node", "group").distinct(), "node"
    )
    counts_df = materialize_with_cleanup(
        members_df.sparkSession,
        lambda: _count_shared_shingles(member_texts_df, minhash),
    )
    member_counts_df = members_df.join(counts_df, "node")
    n_shingles = F.col("n_shingles")
    n_shared = F.col("n_shared")
    bucket_minimums_df = member_counts_df.groupBy(BUCKET_KEY).agg(
        F.min(n_shingles).alias("least_size"),
        F.min(n_shingles - n_shared).alias("least_own"),
    )
    # Lower bound on the number of shingles that any candidate match adds to the union.
    min_added = F.greatest("least_own", F.col("least_size") - n_shared)
    return (
        lookup(
            member_counts_df,
            materialize(bucket_minimums_df),
            BUCKET_KEY,
            spread_by=["node"],
        )
        .filter(100 * n_shared < minhash.min_percent * (n_shingles + min_added))
        .select(members_df.columns)
    )


def _count_shared_shingles(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Count each node's shingles (`n_shingles`) and those also in another group (`n_shared`).

    Hash collisions can only make a shingle appear shared, which loosens the bound.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (minhash.shingles(text.as_py()) for text in batch)
        hash_arrays = (
            np.fromiter(map(xxh64_intdigest, shingles), np.uint64)
            for shingles in shingle_sets
        )
        return pa.array(
            [hashes.view(np.int64) for hashes in hash_arrays], pa.list_(pa.int64())
        )

    shingles_df = texts_df.select(
        "node", "group", F.explode(hash_shingles("text")).alias("shingle")
    )
    is_shared = (F.min("group") != F.max("group")).alias("is_shared")
    shared_df = materialize(
        shingles_df.groupBy("shingle").agg(is_shared).filter("is_shared")
    )
    return (
        lookup(shingles_df, shared_df, ["shingle"], "left", spread_by=["node"])
        .groupBy("node")
        .agg(F.count("*").alias("n_shingles"), F.count("is_shared").alias("n_shared"))
    )
