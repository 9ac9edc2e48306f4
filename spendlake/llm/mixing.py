"""Mix sources by target weight into shuffled shards of whole documents.

Each source's documents are shuffled and split into blocks. Its target word count is converted to an
exact block quota: all blocks for each full epoch, plus the leading blocks for the remainder. A
splitting tree distributes the quotas across shards, and documents are then shuffled within each
shard. Randomness comes from row hashes, so reruns and retries are deterministic.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.llm.rows import pack_row, unpack_row
from spendlake.llm.splitting_tree import MAX_BLOCKS, iter_shard_blocks
from spendlake.llm.text import split_on_whitespace
from spendlake.operators.joins import join_null_safe
from spendlake.operators.ordered import with_running_sums
from spendlake.runtime.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

# Per-source weights are planned on the driver, so the number of sources is limited.
MAX_SOURCES = 1_000_000

_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_no": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "documents": pa.int64(),
        "blocks": pa.int64(),
        "epochs": pa.int64(),
        "rest": pa.int64(),
    }
)


@dataclass(frozen=True)
class Mix:
    """The mixed dataset and its sampling statistics.

    `rows`: one row per sampled copy of a document, with `size`, `epoch`, `shard` and `position`.

    `accounts`: one row per input row, with its `size`, its source's `source_size` and `target`, and
    the number of words sampled from it (`taken`).
    """

    rows: DataFrame
    accounts: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_documents: int = 64,
    blocks_per_shard: int = 256,
    seed: int = 0,
    columns: Sequence[str] | None = None,
) -> Mix:
    """Sample rows (`doc_id`, `text`, `source`) so that per-source word counts follow `weights`.

    `weights` is a mapping (missing sources get weight 0) or a function that builds one from the
    sorted sources, nulls last. The word budget is `total_share` of all input words. Each target is
    capped at `max_epochs` times the source size, with the excess redistributed to other sources.
    Documents are never split; a source's last block is trimmed to the subset closest to the target.

    The outputs include `columns` (default: all); generated columns overwrite any of the same name.
    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled.
    Duplicate rows and rows with null ids are separate documents. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    sized_df = materialize(
        docs.select(
            pack_row(columns),
            F.col("source").cast("string"),
            F.size(split_on_whitespace("text")).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    plan = _build_sampling_plan(
        _collect_source_sizes(sized_df),
        weights,
        total_share,
        max_epochs,
        block_documents,
    )
    planned_df = join_null_safe(
        sized_df, F.broadcast(spark.createDataFrame(plan)), ["source"]
    )
    sampled_df = materialize(_expand_epochs(planned_df.drop("row")))

    quotas = np.zeros(len(plan), np.int64)
    for source_no, last_block in (
        sampled_df.groupBy("source_no").agg(F.max("block")).collect()
    ):
        quotas[source_no] = last_block + 1
    assigned_df = sampled_df.join(
        _assign_blocks_to_shards(spark, quotas, blocks_per_shard, seed),
        ["source_no", "block"],
    )
    assigned_df = materialize(assigned_df.select("row_no", "epoch", "shard"))

    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("lot", "epoch"), "source", "row_no"
    )
    mixed_df = sized_df.join(assigned_df, "row_no").withColumn(
        "position", F.row_number().over(shard_window) - 1
    )
    stats_df = planned_df.join(
        assigned_df.groupBy("row_no").count(), "row_no", "left"
    ).withColumn("taken", F.col("size") * F.coalesce("count", F.lit(0)))
    return Mix(
        unpack_row(mixed_df, ["size", "epoch", "shard", "position"]),
        unpack_row(stats_df, ["size", "source_size", "target", "taken"]),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total_share: float, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, handling capped sources first to redistribute excess."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if (
        total_share < 0
        or max_epochs < 0
        or any(weight < 0 for weight in exact_weights.values())
    ):
        raise ValueError("Weights, total_share and max_epochs must not be negative.")
    remaining_words = Fraction(total_share) * sum(sizes.values())
    remaining_weight = sum(exact_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        filter(exact_weights.get, sizes),
        key=lambda name: sizes[name] / exact_weights[name],
    ):
        uncapped_target = remaining_words * exact_weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def _collect_source_sizes(sized_df: DataFrame) -> list[tuple[Source, int, int]]:
    """Collect (source, word count, non-empty document count), sorted by source with nulls last."""
    totals_df = sized_df.groupBy("source").agg(
        F.sum("size"), F.count_if(F.col("size") > 0)
    )
    sources = totals_df.limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing."
        )
    return sorted(map(tuple, sources), key=lambda row: (row[0] is None, row[0]))


def _build_sampling_plan(
    sources: list[tuple[Source, int, int]],
    weights: Weights | Callable[[list[Source]], Weights],
    total_share: float,
    max_epochs: int,
    block_documents: int,
) -> pa.Table:
    """Compute each source's block count, full `epochs` and remaining target words (`rest`)."""
    sizes = {source: num_words for source, num_words, _ in sources}
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(sizes, weights, total_share, max_epochs)
    max_samples = max_epochs * sum(num_docs for _, _, num_docs in sources)
    block_documents = max(block_documents, 2 * max_samples // MAX_BLOCKS + 1)
    rows = []
    for source_no, (source, num_words, num_docs) in enumerate(sources):
        num_blocks = -(-num_docs // block_documents)
        epochs, remainder = divmod(round(targets[source]), max(1, num_words))
        values = (
            source,
            source_no,
            num_words,
            float(targets[source]),
            num_docs,
            num_blocks,
            epochs,
            remainder,
        )
        rows.append(dict(zip(_PLAN_SCHEMA.names, values)))
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def _expand_epochs(planned_df: DataFrame) -> DataFrame:
    """Return one row per sampled document and `epoch`, with `block` numbered across epochs."""
    ranked_df = _with_random_rank(planned_df.filter(F.col("size") > 0))
    block_window = Window.partitionBy("source_no", "block")
    words_before = F.min(F.col("words_so_far") - F.col("size")).over(block_window)
    blocks_df = materialize(
        ranked_df.withColumn(
            "block", F.expr("CAST(rank - 1 AS decimal(18)) * blocks div documents")
        )
        .withColumn("wanted", F.col("rest") - words_before)
        .withColumn("offered", F.sum("size").over(block_window))
    )
    output_columns = ["source_no", "row_no", "blocks", "block", "epoch"]
    num_full_copies = F.col("epochs") + (F.col("wanted") >= F.col("offered")).cast(
        "long"
    )
    full_blocks_df = blocks_df.filter(num_full_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_full_copies - 1))
    )
    last_blocks_df = (
        blocks_df.filter(F.col("wanted").between(1, F.col("offered") - 1))
        .withColumn("epoch", F.col("epochs"))
        .select(*output_columns, "rank", "size", "wanted")
    )
    trimmed_df = last_blocks_df.groupBy("source_no").applyInArrow(
        _trim_block, last_blocks_df.schema
    )
    return (
        full_blocks_df.select(output_columns)
        .unionByName(trimmed_df.select(output_columns))
        .withColumn("block", F.col("epoch") * F.col("blocks") + F.col("block"))
    )


def _with_random_rank(planned_df: DataFrame) -> DataFrame:
    """Add `rank` and the running total `words_so_far` per source, ordered by row hash (`lot`).

    Hashes are uniform, so equal-width buckets hold about one block each. Only bucket totals are
    accumulated across a whole source, since source sizes can be arbitrarily skewed.
    """
    keys = ["source_no", "lots"]
    bucketed_df = planned_df.withColumn(
        "lots", F.floor((F.col("lot") / 2.0**64 + 0.5) * F.col("blocks"))
    )
    increments = {"rank": F.lit(1), "words_so_far": F.col("size")}
    totals_df = bucketed_df.groupBy(keys).agg(
        *(F.sum(col).alias(f"own_{name}") for name, col in increments.items())
    )
    bucket_totals = {name: F.col(f"own_{name}") for name in increments}
    offsets_df = with_running_sums(
        materialize(totals_df), ["source_no"], ["lots"], bucket_totals
    ).select(
        *keys,
        *(
            (F.col(name) - bucket_totals[name]).alias(f"earlier_{name}")
            for name in increments
        ),
    )
    return (
        with_running_sums(bucketed_df, keys, ["lot", "row_no"], increments)
        .join(offsets_df, keys)
        .withColumns(
            {name: F.col(name) + F.col(f"earlier_{name}") for name in increments}
        )
    )


def _trim_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("rank")
    indices = find_closest_subset_sum(
        block["size"].to_pylist(), block["wanted"][0].as_py()
    )
    return block.take(pa.array(indices, pa.int64()))


def find_closest_subset_sum(sizes: Sequence[int], target: int) -> list[int]:
    """Return the indices of the subset summing closest to `target`; ties go to the smaller sum."""
    # Bit s of reachable[n] is set if a subset of the first n sizes sums to s.
    reachable = list(
        accumulate(sizes, lambda sums, size: sums | sums << size, initial=1)
    )
    total = (reachable[-1] & (2 << target) - 1).bit_length() - 1
    if upper_sums := reachable[-1] >> target:
        excess = (upper_sums & -upper_sums).bit_length() - 1
        total = target + excess if excess < target - total else total
    indices = []
    for i in reversed(range(len(sizes))):
        if not reachable[i] >> total & 1:
            indices.append(i)
            total -= sizes[i]
    return indices


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return the `shard` assigned to each (`source_no`, `block`) pair."""
    num_shards = -(-int(quotas.sum()) // blocks_per_shard)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                sources, blocks = zip(
                    *iter_shard_blocks(quotas, num_shards, shard, seed)
                )
                yield pa.record_batch(
                    {
                        "shard": [shard] * len(blocks),
                        "source_no": sources,
                        "block": blocks,
                    }
                )

    return spark.range(num_shards).mapInArrow(
        assign_blocks, "shard long, source_no long, block long"
    )
