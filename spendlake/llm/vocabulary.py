"""Tokenize documents into blocks, build a vocabulary, and encode tokens as word ids.

Text is ASCII-lowercased and split on ASCII whitespace, and each document gets one end token.
Each block joins only its distinct words to the vocabulary, so frequent words do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.id_columns import pack_columns, run_starts, unpack_columns
from spendlake.llm.text import or_empty
from spendlake.operators.ordered import with_running_sums

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""

UNKNOWN_ID = 0


@dataclass(frozen=True)
class Unigrams:
    """Training-set frequency of each word id.

    Ids are frequency ranks, so all words with the same count share one entry. N tokens have fewer
    than sqrt(2 N) distinct counts, which is a few million entries for 100 TB.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Unigrams":
        end_id = F.max(
            F.when(F.col("word") == _END_TOKEN, F.col("id")).otherwise(UNKNOWN_ID)
        )
        freq_groups = (
            vocabulary.groupBy("count").agg(F.min("id"), F.count("*"), end_id).collect()
        )
        rows = [(0, UNKNOWN_ID, 0, UNKNOWN_ID), *sorted(freq_groups, reverse=True)]
        counts, first_ids, n_words, end_ids = np.array(rows).T.copy()
        return cls(
            first_ids,
            counts,
            int(counts @ n_words),
            int(n_words.sum()),
            int(end_ids.max()),
        )

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[
            np.searchsorted(self.first_ids, ids, side="right") - 1
        ].astype(float)

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return probabilities with add-0.5 smoothing. All unknown words share one extra entry."""
        return (self.count(ids) + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


def tokenize(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Return one row per document block, with its distinct `words` and `tokens` indexing into them.

    Blocks depend on the partitioning of `docs`, so materialize the result before reusing it.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            buckets = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // block_bytes
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_starts([buckets])), len(batch)]
            ):
                yield _tokenize_block(next(block_ids), batch.slice(start, end - start))

    texts = docs.select(
        "doc_id", or_empty("text").alias("text"), held_out.alias("held_out")
    )
    return texts.mapInArrow(
        tokenize_partition,
        f"block long, doc_id array<{texts.dtypes[0][1]}>, held_out array<boolean>, "
        "n_tokens array<long>, tokens binary, words array<string>, counts array<long>",
    )


def _tokenize_block(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    # Trailing whitespace makes the split emit an empty string, which serves as the end token.
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(batch["text"], _END_TOKEN, " ")
    )
    words = pc.ascii_split_whitespace(pc.ascii_lower(padded))
    encoded = words.flatten().dictionary_encode()
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    tokens = encoded.indices.to_numpy()
    train_mask = ~batch["held_out"].fill_null(True).to_numpy(zero_copy_only=False)
    counts = np.bincount(
        tokens[train_mask.repeat(lengths)], minlength=len(encoded.dictionary)
    )
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_id": _to_single_list_array(batch["doc_id"]),
            "held_out": _to_single_list_array(batch["held_out"]),
            "n_tokens": _to_single_list_array(lengths),
            "tokens": [pack_columns([tokens])],
            "words": _to_single_list_array(encoded.dictionary),
            "counts": _to_single_list_array(counts),
        }
    )


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def count_words(blocks: DataFrame) -> DataFrame:
    """Return each training `word` with its `count` and frequency-rank `id` (1 = most frequent)."""
    counts = (
        blocks.select(F.inline(F.arrays_zip("words", "counts")))
        .filter(F.col("counts") > 0)
        .groupBy(F.col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    return with_running_sums(counts, [], [F.desc("count"), "word"], {"id": F.lit(1)})


def encode(blocks: DataFrame, vocabulary: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Encode each block's `tokens` as word ids and add per-document `n_known` and `base_score`."""

    def encode_block(block: pa.Table, known_words: pa.Table) -> pa.Table:
        (indices,) = unpack_columns(block["tokens"][0].as_py())
        ids = np.full(indices.max() + 1, UNKNOWN_ID)
        ids[known_words["place"].to_numpy()] = known_words["id"].to_numpy()
        lengths = block["n_tokens"][0].values.to_numpy()

        def sum_per_doc(values: np.ndarray) -> pa.Array:
            return _to_single_list_array(
                np.add.reduceat(values[indices], np.cumsum(lengths) - lengths)
            )

        return (
            block.drop_columns("tokens")
            .append_column("tokens", pa.array([pack_columns([ids[indices]])]))
            .append_column("n_known", sum_per_doc((ids != UNKNOWN_ID).astype(np.int64)))
            .append_column(
                "base_score", sum_per_doc(np.log10(unigrams.probability(ids)))
            )
        )

    known_words = (
        blocks.select(
            F.col("block").alias("of"), F.posexplode("words").alias("place", "word")
        )
        .join(vocabulary, "word")
        .select("of", "place", "id")
    )
    pruned = blocks.drop("words", "counts")
    schema = f"{pruned.schema.toDDL()}, n_known array<long>, base_score array<double>"
    return (
        pruned.groupBy("block")
        .cogroup(known_words.groupBy("of"))
        .applyInArrow(encode_block, schema)
    )
