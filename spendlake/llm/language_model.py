"""A trigram language model for scoring texts, stored as sharded Elias-Fano tries.

No training n-grams are pruned. A trigram "u v w" is sharded by its last two words (Brants et al.,
EMNLP 2007), so one shard serves a token's lookups at every order, and frequent words are spread
across all shards. The model is never collected or broadcast: blocks of texts send their distinct
n-grams to the shards as batched messages (see `parcels`) and receive per-text sums.

Each order is interpolated with the next lower order, weighted as m pseudo-counts:

    P(w | v)   = (c(v w)   + m(v)   P(w))     / (c(v)   + m(v))
    P(w | u v) = (c(u v w) + m(u v) P(w | v)) / (c(u v) + m(u v))

As in Witten-Bell smoothing, m grows with the number of distinct words that follow a context,
estimated here from word counts using Heaps' law. The backoff weight m(u v) / (c(u v) + m(u v)) is
stored in the shard of "u v", so it is applied one token early and factored out of the stored
trigram probability (Heafield et al., EMNLP 2012). The total for a text is unchanged.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import task_files
from spendlake.llm.elias_fano import join_parts, split_parts
from spendlake.llm.id_columns import (
    Columns,
    run_starts,
    hash_partition,
    sum_by_key,
    unpack_columns,
)
from spendlake.llm.ngram_trie import NOT_FOUND, STEPS_PER_DECADE, TrieLevel, quantise
from spendlake.llm.parcels import (
    MESSAGE_SCHEMA,
    Route,
    iter_message_chunks,
    map_message_chunks,
)
from spendlake.llm.vocabulary import UNKNOWN_ID, Unigrams, count_words, encode, tokenize
from spendlake.operators.sizes import shuffle_partitions
from spendlake.runtime import files
from spendlake.runtime.scratch import (
    materialize,
    passing_steps,
    materialize_with_cleanup,
    new_scratch_path,
)

BLOCK_BYTES = 8 * 1024**2
SHARD_TOKENS = 1_000_000
SMOOTHING = 8.0

# Above this many shards per shuffle partition, a task builds several tries sequentially.
_TASKS_PER_PARTITION = 4

# Sized so that the arrays for one batch of lookups fit in the CPU cache.
_LOOKUP_BATCH_SIZE = 2**15

_HEAPS_EXPONENT = 0.8


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the path to its vocabulary and tries, and the metadata each task needs."""

    folder: str
    shards: int
    smoothing: float
    unigrams: Unigrams

    def bigram_probability(
        self, prev_ids: np.ndarray, word_ids: np.ndarray, count: np.ndarray | int
    ) -> np.ndarray:
        context_count = self.unigrams.count(prev_ids)
        prior = self._prior(context_count)
        return (count + prior * self.unigrams.probability(word_ids)) / (
            context_count + prior
        )

    def pair_prior(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        counts = self.unigrams.count(first) * self.unigrams.count(second)
        return self._prior(counts / self.unigrams.tokens)

    def _prior(self, expected_count: np.ndarray) -> np.ndarray:
        return self.smoothing * (1 + expected_count) ** _HEAPS_EXPONENT


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    smoothing: float = SMOOTHING,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Train on the `text` of all rows and write the model to an unused `folder`.

    Higher `smoothing` gives less weight to long contexts. `shard_tokens` and `block_bytes` control
    memory use per task, about 200 MB by default; they never affect scores.
    """
    return _train(docs, F.lit(False), folder, smoothing, shard_tokens, block_bytes)[0]


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a trained model from `folder`."""
    settings = json.loads(files.read_text(spark, f"{folder}/model.json"))
    unigrams = Unigrams.of(spark.read.parquet(f"{folder}/vocabulary"))
    return LanguageModel(
        files.qualify_path(spark, folder), unigrams=unigrams, **settings
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score the full `text` of every row. Returns `doc_id` and:

    - `n_tokens`, `n_known`: the total and in-vocabulary token counts, including the end token;
    - `train_tokens`: the number of training tokens;
    - `base_score`, `score`: the log10 probability under the unigram and trigram models.

    A null text is treated as empty and has one token. Rows are scored independently, even with null
    or duplicate ids; other columns are ignored. Empty input produces empty output. A model with no
    training data scores every text as 0.
    """
    spark = docs.sparkSession

    def encode_docs() -> DataFrame:
        blocks_df = materialize(tokenize(docs, F.lit(True), block_bytes))
        return encode(
            blocks_df, spark.read.parquet(f"{model.folder}/vocabulary"), model.unigrams
        )

    return _score(materialize_with_cleanup(spark, encode_docs), model).drop("held_out")


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    folder: str | None = None,
    *,
    smoothing: float = SMOOTHING,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `held_out` is false and score all rows, reading the texts once.

    Returns the same columns as `score_texts`, plus `held_out`.
    """
    model, encoded_df = _train(
        docs, held_out, folder, smoothing, shard_tokens, block_bytes
    )
    return _score(encoded_df, model)


def _train(
    docs: DataFrame,
    held_out: Column,
    folder: str | None,
    smoothing: float,
    shard_tokens: int,
    block_bytes: int,
) -> tuple[LanguageModel, DataFrame]:
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder or new_scratch_path(spark))
    encoded_path = new_scratch_path(spark)
    with passing_steps(spark):
        blocks_df = materialize(tokenize(docs, held_out, block_bytes))
        vocabulary_df = materialize(count_words(blocks_df), f"{folder}/vocabulary")
        unigrams = Unigrams.of(vocabulary_df)
        encoded_df = materialize(
            encode(blocks_df, vocabulary_df, unigrams), encoded_path
        )
    settings = {"shards": unigrams.tokens // shard_tokens + 1, "smoothing": smoothing}
    model = LanguageModel(folder, unigrams=unigrams, **settings)
    with passing_steps(spark):
        _write_tries(encoded_df, model).write.parquet(f"{folder}/shards")
    files.publish_text(spark, f"{folder}/model.json", json.dumps(settings))
    return model, encoded_df


def _extract_trigrams(
    model: LanguageModel, ids: np.ndarray, *extra_columns: np.ndarray
) -> Columns:
    """Return columns (shard, v, w, u, *extra_columns, 1) with one row per trigram "u v w"."""
    end_id = model.unigrams.end_id
    # Each text's end token doubles as the next text's start token. Context never extends past it.
    prev_ids = np.roll(ids, 1)
    prev2_ids = np.where(prev_ids == end_id, UNKNOWN_ID, np.roll(ids, 2))
    shard = hash_partition([prev_ids, ids], model.shards)
    return [
        shard,
        prev_ids,
        ids,
        prev2_ids,
        *extra_columns,
        np.ones(len(ids), np.int64),
    ]


def _write_tries(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a DataFrame that writes each shard's trie when evaluated and reports its size."""
    shard_route = Route.to(model.shards)

    def emit_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            is_train = np.repeat(
                [flag is False for flag in block["held_out"]], block["n_tokens"]
            )
            yield shard_route.send(
                _extract_trigrams(model, unpack_columns(block["tokens"])[0][is_train])
            )

    def write_shard_trie(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trigram_counts = [np.zeros(0, np.int64)] * 4
        for _, trigrams in iter_message_chunks(batches):
            trigram_counts = _merge_counts(trigram_counts, trigrams)
        trie = _encode_trie(model, *trigram_counts)
        with task_files.Draft(f"{model.folder}/tries") as staged_file:
            staged_file.write(trie.tobytes())
            staged_file.commit(f"{key[0]}.trie")
        yield pa.record_batch({"shard": [key[0]], "bytes": [trie.nbytes]})

    messages_df = encoded_df.select("held_out", "n_tokens", "tokens").mapInArrow(
        emit_trigrams, MESSAGE_SCHEMA
    )
    routed_df = shard_route.relay(messages_df).withColumn(
        "shard", F.col("address").cast("int")
    )
    all_shards_df = encoded_df.sparkSession.range(model.shards).selectExpr(
        "int(id) AS shard"
    )
    num_tasks = min(
        model.shards, _TASKS_PER_PARTITION * shuffle_partitions(encoded_df.sparkSession)
    )
    return (
        routed_df.unionByName(all_shards_df, allowMissingColumns=True)
        .repartitionById(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(write_shard_trie, "shard int, bytes long")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from (row.as_py() for row in batch.to_struct_array())


def _merge_counts(*partial_counts: Columns) -> Columns:
    *keys, counts = map(np.concatenate, zip(*partial_counts))
    return sum_by_key(keys, counts)


def _encode_trie(
    model: LanguageModel,
    prev_ids: np.ndarray,
    word_ids: np.ndarray,
    prev2_ids: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Encode the trigrams "u v w" as a three-level trie keyed by v, then w, then u."""
    is_new_context = run_starts([prev_ids])
    is_new_pair = run_starts([prev_ids, word_ids])
    pair_starts = np.flatnonzero(is_new_pair)
    first = prev_ids[pair_starts]
    second = word_ids[pair_starts]
    pair_counts = np.add.reduceat(counts, pair_starts)
    bigram_probs = model.bigram_probability(first, second, pair_counts)
    prior = model.pair_prior(first, second)
    backoff = np.where(
        second == model.unigrams.end_id, 1, prior / (pair_counts + prior)
    )

    is_trigram = prev2_ids != UNKNOWN_ID
    pair_indices = (np.cumsum(is_new_pair) - 1)[is_trigram]
    trigram_scores = bigram_probs[pair_indices] + counts[is_trigram] / model.pair_prior(
        prev2_ids[is_trigram], prev_ids[is_trigram]
    )

    contexts = prev_ids[is_new_context]
    context_indices = (np.cumsum(is_new_context) - 1)[pair_starts]
    return join_parts(
        [
            TrieLevel.encode(1, np.zeros_like(contexts), contexts),
            TrieLevel.encode(
                len(contexts),
                context_indices,
                second,
                [quantise(bigram_probs), quantise(backoff)],
            ),
            TrieLevel.encode(
                len(pair_starts),
                pair_indices,
                prev2_ids[is_trigram],
                [quantise(trigram_scores)],
            ),
        ]
    )


def _lookup_log_probs(
    model: LanguageModel,
    trie: list[TrieLevel],
    prev_ids: np.ndarray,
    word_ids: np.ndarray,
    prev2_ids: np.ndarray,
) -> np.ndarray:
    """Return each word's quantised log probability plus the backoff weight for the next word."""
    contexts, bigrams, trigrams = trie
    bigram_nodes = bigrams.children(
        contexts.children(np.zeros_like(prev_ids), prev_ids), word_ids
    )
    trigram_nodes = trigrams.children(bigram_nodes, prev2_ids)
    has_bigram = bigram_nodes != NOT_FOUND
    has_trigram = trigram_nodes != NOT_FOUND
    (bigram_scores, backoff), (trigram_scores,) = bigrams.values, trigrams.values

    log_probs = np.empty(len(word_ids), np.int64)
    log_probs[~has_bigram] = quantise(
        model.bigram_probability(prev_ids[~has_bigram], word_ids[~has_bigram], 0)
    )
    log_probs[has_bigram & ~has_trigram] = bigram_scores[
        bigram_nodes[has_bigram & ~has_trigram]
    ]
    log_probs[has_trigram] = trigram_scores[trigram_nodes[has_trigram]]
    log_probs[has_bigram] += backoff[bigram_nodes[has_bigram]]
    return log_probs


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    shard_route = Route.to(model.shards)
    block_route = Route.to(encoded_df.count())

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            (ids,) = unpack_columns(block["tokens"])
            text_indices = np.arange(len(block["n_tokens"])).repeat(block["n_tokens"])
            yield shard_route.send(
                _extract_trigrams(
                    model, ids, np.full_like(ids, block["block"]), text_indices
                )
            )

    def score_trigrams(shard: int, requests: Columns) -> pa.RecordBatch:
        trie_buffer = task_files.memory_map_file(f"{model.folder}/tries/{shard}.trie")
        trie = [
            TrieLevel(level)
            for level in split_parts(np.frombuffer(trie_buffer, np.int64))
        ]
        *trigram_columns, block_ids, text_indices, counts = requests
        log_probs = [
            _lookup_log_probs(
                model,
                trie,
                *(ids[i : i + _LOOKUP_BATCH_SIZE] for ids in trigram_columns),
            )
            for i in range(0, len(counts), _LOOKUP_BATCH_SIZE)
        ]
        return block_route.send(
            [block_ids, text_indices, counts * np.concatenate(log_probs)]
        )

    def aggregate_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
        text_columns = {
            name: block[name][0].values
            for name in block.column_names
            if name != "block"
        }
        log_probs = np.zeros(len(text_columns["doc_id"]), np.int64)
        for _, (text_indices, partial_sums) in iter_message_chunks(
            responses.to_batches()
        ):
            np.add.at(log_probs, text_indices, partial_sums)
        # Clamp the score, since rounding could push a probability close to 1 above 1.
        return pa.table(
            text_columns | {"score": np.minimum(log_probs, 0) / STEPS_PER_DECADE}
        )

    requests_df = encoded_df.select("block", "n_tokens", "tokens").mapInArrow(
        emit_requests, MESSAGE_SCHEMA
    )
    responses_df = block_route.relay(
        map_message_chunks(shard_route.relay(requests_df), score_trigrams)
    )
    stats_df = encoded_df.drop("tokens")
    text_schema = stats_df.select(
        F.inline(F.arrays_zip(*stats_df.drop("block").columns))
    ).schema
    return (
        stats_df.groupBy("block")
        .cogroup(responses_df.groupBy("address"))
        .applyInArrow(aggregate_scores, f"{text_schema.toDDL()}, score double")
        .withColumn("train_tokens", F.lit(model.unigrams.tokens).cast("long"))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )
