"""Near-duplicate clustering with MinHash LSH, sequential Bayesian pruning and exact verification.

Identical texts map to one node. Nodes whose signatures match in a band share a bucket and become
candidate pairs. Candidates are pruned by signature, then verified on their full shingle sets.

A bucket's pairs are never fully enumerated. The first pass compares each node with its bucket's
most central node, which connects a group of any size in linear time. The second pass compares the
nodes still outside their bucket's largest group with the rest of the bucket. If there are many, a
shared-shingle count first filters out those that cannot match. This yields the same groups as
comparing all candidate pairs. Both passes partition their work into tiles of bounded size.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.llm.crowds import BUCKET_KEY, find_prunable_members
from spendlake.llm.minhash import VALUE_TYPE, MinHash
from spendlake.llm.rows import pack_row, unpack_row
from spendlake.llm.text import digest, or_empty
from spendlake.operators.components import connected_components
from spendlake.operators.groups import with_group_aggregates
from spendlake.operators.joins import lookup
from spendlake.operators.sieve import sifted
from spendlake.runtime.scratch import materialize, materialize_with_cleanup

# Approximate shingle budget for each side of a tile. Every text uses at least 1/256 of it.
_TILE_SHINGLES = 2**18
_TILE_KEY = ("contest", "probe_part", "target_part")

# Above this many nodes outside a bucket's largest group, counting shared shingles is cheaper than
# pairwise comparison.
_LARGE_BUCKET_NODES = 256

# A probe is only compared with targets of a lower `side`, so these sentinels pair with all others.
_HIGHEST_SIDE, _LOWEST_SIDE = 2**63 - 1, -1


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    columns: Sequence[str] | None = None
) -> DataFrame:
    """Group rows whose full `text` values are near-duplicates, directly or transitively. Adds:

    - `n_shingles`: the size of the text's shingle set;
    - `component_id`: the smallest `doc_id` in the row's group;
    - `kept`: whether the row's `doc_id` equals `component_id`.

    A null or blank text has no shingles and matches nothing. A null id is the smallest only in a
    group with no non-null id. Duplicate rows get the same result, and rows that share only an id
    are separate documents. Empty input gives an empty result. `columns` (default: all) pass
    through, unless a result column has the same name.
    """
    return unpack_row(
        _assign_components(docs, minhash, columns),
        ["n_shingles", "component_id", "kept"],
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id from each `find_near_duplicates` group.

    Ties on that id are broken by a hash of the row contents, so the result does not depend on
    input order.
    """
    kept = _assign_components(docs, minhash).where("kept")
    # Tie-breaking shuffles the texts again, so only do it if there are duplicate ids.
    if not docs.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        tiebreaker = F.xxhash64(F.col("row").cast("string"))
        kept = kept.groupBy("group", "doc_id").agg(
            F.min_by("row", tiebreaker).alias("row")
        )
    return kept.select("row.*")


def _assign_components(
    docs: DataFrame, minhash: MinHash, columns: Sequence[str] | None = None
) -> DataFrame:
    groups = materialize_with_cleanup(
        docs.sparkSession, partial(_cluster_distinct_texts, docs, minhash)
    )
    rows = docs.select(pack_row(columns), "doc_id", digest("text").alias("digest"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(
        F.col("doc_id")
    )
    return (
        lookup(rows, groups, ["digest"], spread_by=["doc_id"])
        .withColumn("component_id", component_id)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _cluster_distinct_texts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `digest`, `n_shingles`, `group` and the group's `lowest` id for each distinct text."""
    texts = docs.select(
        "doc_id",
        digest("text").alias("digest"),
        or_empty("text").cast("binary").alias("text"),
    )
    nodes = materialize(_compute_signatures(texts, minhash))
    members = materialize(_find_shared_buckets(nodes, minhash))
    candidates = materialize(
        nodes.join(members, "node", "left_semi").select("node", "digest")
    )
    prefiltered = sifted(texts, candidates, F.xxhash64("digest"))
    candidate_texts = materialize(
        lookup(prefiltered, candidates, ["digest"], spread_by=["doc_id"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def find_edges(seats: DataFrame) -> DataFrame:
        plausible_pairs = _apply_per_tile(
            _split_into_tiles(seats).join(nodes.select("node", "signature"), "node"),
            partial(_prune_candidate_pairs, minhash),
            "node long, side long, partners array<long>",
        )
        edges = _apply_per_tile(
            plausible_pairs.join(candidate_texts, "node"),
            partial(_verify_candidate_pairs, minhash),
            "node long, root long",
        )
        return edges.drop(*_TILE_KEY)

    roots = connected_components(find_edges(_build_leader_comparisons(members)))
    unresolved = _find_unresolved_members(
        _with_group(members, roots), candidate_texts, minhash
    )
    cross_group_edges = materialize(
        find_edges(_build_cross_group_comparisons(unresolved))
    )
    if not cross_group_edges.isEmpty():
        roots = connected_components(roots.unionByName(cross_group_edges))
    grouped = _with_group(nodes.drop("signature"), roots)
    min_doc_ids = materialize(
        grouped.groupBy("group").agg(F.min("doc_id").alias("lowest"))
    )
    return lookup(grouped, min_doc_ids, ["group"], spread_by=["node"]).drop(
        "node", "doc_id"
    )


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("group", F.coalesce("root", "node")).drop("root")


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a node and signature per distinct text. Node ids are stable only once materialized."""
    arrow_type = pa.struct([("n_shingles", pa.int64()), ("signature", pa.binary())])

    @F.arrow_udf("n_shingles long, signature binary")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        shingle_sets = (minhash.shingles(text.as_py()) for text in batch)
        return pa.array(
            [(len(shingles), minhash.signature(shingles)) for shingles in shingle_sets],
            arrow_type,
        )

    return (
        texts.select("doc_id", "digest", compute_sketch("text").alias("sketch"))
        .groupBy("digest", "sketch.n_shingles", "sketch.signature")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `node`, `bucket` and bucket `size` for each member of a multi-node LSH bucket."""
    band_bytes = minhash.band_values * VALUE_TYPE.itemsize
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    weight = F.least(F.col("n_shingles") + _TILE_SHINGLES // 256, F.lit(_TILE_SHINGLES))
    members = (
        nodes.where(F.col("n_shingles") > 0)
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1))))
        .select("node", weight.alias("weight"), "band", bucket.alias("bucket"))
    )
    members_with_size = with_group_aggregates(
        members, BUCKET_KEY, {"size": F.count("*")}
    )
    return members_with_size.where(F.col("size") > 1)


def _build_leader_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison set (`contest`) per leader, from the nodes of all buckets it leads.

    A bucket's leader is the node whose buckets have the largest total size. Among edited copies,
    that tends to be the original.
    """
    centrality = F.sum("size").over(Window.partitionBy("node"))
    leaders = (
        members.withColumn("pull", centrality)
        .groupBy(BUCKET_KEY)
        .agg(F.max_by("node", F.struct("pull", "node")).alias("contest"))
    )
    members_with_leader = lookup(
        members, materialize(leaders), BUCKET_KEY, spread_by=["node"]
    )
    is_leader = F.col("node") == F.col("contest")
    return members_with_leader.select(
        "contest",
        "node",
        "weight",
        is_leader.alias("is_probe"),
        F.when(is_leader, _HIGHEST_SIDE).otherwise(F.col("node")).alias("side"),
        F.lit(None).cast("int").alias("band"),
    ).distinct()


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-group bucket's `largest` group and count of other nodes (`outsiders`)."""
    n_outside_largest = F.sum("count") - F.max("count")
    return materialize(
        members.groupBy(*BUCKET_KEY, "group")
        .count()
        .groupBy(BUCKET_KEY)
        .agg(
            F.max_by("group", "count").alias("largest"),
            n_outside_largest.alias("outsiders"),
        )
        .where(F.col("outsiders") > 0)
    )


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members that may match another group in their bucket, with the bucket's `largest`."""
    multi_group_buckets = _find_multi_group_buckets(members)
    large_buckets = multi_group_buckets.where(F.col("outsiders") > _LARGE_BUCKET_NODES)
    if not large_buckets.isEmpty():
        large_bucket_members = materialize(
            lookup(members, large_buckets, BUCKET_KEY, "left_semi", spread_by=["node"])
        )
        prunable = materialize(
            find_prunable_members(large_bucket_members, texts, minhash).select(
                "node", "band"
            )
        )
        members = members.join(prunable, ["node", "band"], "left_anti")
        multi_group_buckets = _find_multi_group_buckets(members)
    return lookup(members, multi_group_buckets, BUCKET_KEY, spread_by=["node"])


def _build_cross_group_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison set per bucket: nodes outside its `largest` group against all nodes."""
    is_outside_largest = F.col("group") != F.col("largest")
    probe_flags = F.when(is_outside_largest, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return members.select(
        F.col("bucket").alias("contest"),
        "node",
        "weight",
        F.explode(probe_flags).alias("is_probe"),
        F.when(is_outside_largest, F.col("group"))
        .otherwise(_LOWEST_SIDE)
        .alias("side"),
        "band",
    )


def _split_into_tiles(seats: DataFrame) -> DataFrame:
    """Hash-partition each comparison set's probes and targets, with one tile per partition pair."""
    is_probe = F.col("is_probe")
    weights = seats.groupBy("contest").agg(
        F.sum(F.when(is_probe, F.col("weight"))).alias("probe_weight"),
        F.sum(F.when(~is_probe, F.col("weight"))).alias("target_weight"),
    )

    def explode_partitions(weight_col: str, has_role: Column) -> Column:
        n_partitions = F.ceil(F.col(weight_col) / _TILE_SHINGLES)
        node_partition = F.array(F.pmod(F.xxhash64("node"), n_partitions))
        return F.explode(
            F.when(has_role, node_partition).otherwise(
                F.sequence(F.lit(0), n_partitions - 1)
            )
        )

    return (
        lookup(seats, materialize(weights), ["contest"], spread_by=["node"])
        .withColumn("probe_part", explode_partitions("probe_weight", is_probe))
        .withColumn("target_part", explode_partitions("target_weight", ~is_probe))
        .select(*_TILE_KEY, "node", "is_probe", "side", "band")
    )


def _apply_per_tile(
    seats: DataFrame, func: Callable[[list[dict]], Iterable[dict]], columns: str
) -> DataFrame:
    """Apply `func` to the rows of each tile. Most tiles are tiny, so many share an Arrow batch."""
    schema = StructType(
        [*seats.select(*_TILE_KEY).schema, *StructType.fromDDL(columns)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch.select(_TILE_KEY).to_pylist(), batch["seats"])
            rows = [
                tile_key | row
                for tile_key, entries in tiles
                for row in func(entries.as_py())
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    entry = F.struct(*seats.drop(*_TILE_KEY).columns)
    return (
        seats.groupBy(*_TILE_KEY)
        .agg(F.collect_list(entry).alias("seats"))
        .mapInArrow(process_batches, schema)
    )


def _prune_candidate_pairs(minhash: MinHash, seats: list[dict]) -> Iterator[dict]:
    """Yield the nodes of pairs that survive pruning, with each probe's targets in `partners`."""
    signatures = np.frombuffer(
        b"".join(entry["signature"] for entry in seats), VALUE_TYPE
    )
    is_probe = np.array([entry["is_probe"] for entry in seats])
    sides = np.array([entry["side"] for entry in seats])
    pairs = np.argwhere(is_probe[:, None] & ~is_probe & (sides[:, None] > sides))
    plausible_pairs = minhash.plausible(
        signatures.reshape(len(seats), -1), pairs, seats[0]["band"]
    )
    targets_by_probe = defaultdict(list)
    for probe, target in plausible_pairs.tolist():
        targets_by_probe[seats[probe]["node"]].append(seats[target]["node"])
    side_by_node = {
        seats[i]["node"]: seats[i]["side"] for i in np.unique(plausible_pairs)
    }
    for node, side in side_by_node.items():
        yield {"node": node, "side": side, "partners": targets_by_probe[node]}


def _verify_candidate_pairs(minhash: MinHash, seats: list[dict]) -> Iterator[dict]:
    """Yield pairs whose full shingle sets are similar, skipping sides already connected."""
    by_node = {entry["node"]: entry for entry in seats}
    components = {entry["side"]: {entry["side"]} for entry in seats}
    get_shingles = cache(lambda node: minhash.shingles(by_node[node]["text"]))
    for entry in seats:
        for target in entry["partners"]:
            left = components[entry["side"]]
            right = components[by_node[target]["side"]]
            if left is not right and minhash.are_similar(
                get_shingles(entry["node"]), get_shingles(target)
            ):
                left |= right
                components.update(dict.fromkeys(right, left))
                yield {"node": entry["node"], "root": target}
