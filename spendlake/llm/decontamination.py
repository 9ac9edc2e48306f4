"""Detect benchmark passages in training texts by winnowing (Schleimer et al., SIGMOD 2003).

The minimum of every w consecutive k-gram hashes is kept as a fingerprint. Two texts that share
w + k - 1 consecutive words therefore share a fingerprint at the same offset within those words.
Matching fingerprints are extended to full windows and compared word by word, so the result is
exact: no occurrence is missed, and hash collisions cause no false positives.

Only built-in Spark functions are used. Texts are fingerprinted map-side, and only the context
around candidate matches is joined with the benchmark, which may be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.arrays import let
from spendlake.llm.rows import pack_row, unpack_row
from spendlake.llm.text import split_normalized_words, digest, ngram_hashes
from spendlake.operators.joins import lookup, union_all
from spendlake.operators.sieve import sifted
from spendlake.operators.sizes import is_broadcastable
from spendlake.runtime.scratch import materialize, materialize_with_cleanup

# A fingerprint packs the hash into the high bits and the k-gram position into the low bits, so ties
# resolve to the leftmost k-gram. No string in Spark can hold 2 ** 30 words.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters (k and w) that detect every shared run of `span` words."""

    span: int

    @property
    def gram_words(self) -> int:
        return self.span // 2 + 1

    def fingerprints(self, texts_df: DataFrame) -> DataFrame:
        """Return one row per run of `span` words, with its `start` and its fingerprint's `hash` and
        position (`place`). `is_new` is false if the previous run has the same fingerprint.
        """
        max_offset = self.span - self.gram_words
        packed_hashes = F.transform(
            ngram_hashes(F.col("words"), self.gram_words),
            lambda ngram_hash, position: ngram_hash.bitwiseAND(~_POSITION_MASK)
            + position,
        )
        start = F.col("start")

        def select_fingerprint(window_start: Column) -> Column:
            hashes = [
                F.get("grams", window_start + offset)
                for offset in range(max_offset + 1)
            ]
            return F.least(*hashes) if max_offset else hashes[0]

        # Use an outer explode, or Spark would recompute the n-grams to filter out empty arrays.
        return (
            texts_df.withColumn("grams", packed_hashes)
            .select("*", F.posexplode_outer("grams").alias("start", "gram"))
            .filter(start + max_offset < F.size("grams"))
            .select(
                *texts_df.columns,
                start,
                F.shiftrightunsigned(select_fingerprint(start), _POSITION_BITS).alias(
                    "hash"
                ),
                select_fingerprint(start)
                .bitwiseAND(_POSITION_MASK)
                .cast("int")
                .alias("place"),
                (
                    (start == 0)
                    | (select_fingerprint(start) != select_fingerprint(start - 1))
                ).alias("is_new"),
            )
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window_words: int = 13,
    min_hit_percent: int = 5,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Search the full `text` of every row for windows of benchmark items (`item_id`, `text`).

    Words are compared after stripping ASCII punctuation and lowercasing A-Z. A window is a run of
    `window_words` words in an item; a shorter item is a single window. Adds these columns:

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matching window;
    - `hit_spans`: the ranges of matched words, as zero-based `first` and `last` positions;
    - `item_ids`: the ids of items with a matching window, as strings in ascending order;
    - `contaminated`: true if there are hits and they cover at least `min_hit_percent` of the words.

    Null texts in either input have no words. Duplicate items count once, and an item with a null
    id produces hits but is omitted from `item_ids`. Duplicate rows each get a result. Either input
    may be empty. `columns` (default: all) pass through, unless a result column has the same name.
    """

    def aggregate_hits() -> DataFrame:
        hits_df = _find_occurrences(docs_df, benchmark_df, window_words)
        spans = F.collect_set(F.struct("start", "length"))
        return hits_df.groupBy("digest").agg(
            let(_covered_word_positions(spans), _positions_to_ranges).alias(
                "hit_spans"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )

    hits_by_digest_df = materialize_with_cleanup(docs_df.sparkSession, aggregate_hits)
    word_counts_df = docs_df.select(
        pack_row(columns),
        "doc_id",
        digest("text").alias("digest"),
        F.size(split_normalized_words("text")).cast("long").alias("n_words"),
    )
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    meets_threshold = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    result_df = (
        lookup(
            word_counts_df, hits_by_digest_df, ["digest"], "left", spread_by=["doc_id"]
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
        )
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
    )
    return unpack_row(
        result_df, ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]
    )


def _find_occurrences(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per window match, with the text's `digest`, `start`, `length` and `item_id`."""
    # Short items need denser fingerprints. Round down to powers of two to limit the number of passes.
    spans = [
        window_words,
        *(2**power for power in reversed(range(window_words.bit_length()))),
    ]
    items_df = materialize(
        benchmark_df.select(
            F.col("item_id").cast("string"),
            split_normalized_words("text").alias("words"),
        )
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .withColumn("span", _longest_span_within(spans, F.col("length")))
    )
    required_spans = sorted(
        span for (span,) in items_df.select("span").dropna().distinct().collect()
    )
    texts_df = docs_df.select(
        digest("text").alias("digest"), split_normalized_words("text").alias("words")
    )
    return union_all(
        _match_benchmark_items(
            texts_df,
            items_df.filter(F.col("span") == span),
            Winnowing(span),
            window_words,
        )
        for span in required_spans or [window_words]
    )


def _longest_span_within(spans: Sequence[int], length: Column) -> Column:
    return F.coalesce(*(F.when(length >= span, span) for span in spans))


def _match_benchmark_items(
    texts_df: DataFrame, items_df: DataFrame, winnowing: Winnowing, max_length: int
) -> DataFrame:
    windows_df = materialize(
        winnowing.fingerprints(items_df)
        .filter(F.col("start") + F.col("length") <= F.size("words"))
        .select(
            "item_id",
            "hash",
            (F.col("place") - F.col("start")).alias("lead"),
            "length",
            _extract_phrase("words", F.col("start")).alias("phrase"),
        )
        .distinct()
    )
    context_start = F.greatest(
        F.col("place") - (winnowing.span - winnowing.gram_words), F.lit(0)
    )
    candidates_df = sifted(
        winnowing.fingerprints(texts_df).filter("is_new"), windows_df, F.col("hash")
    ).select(
        "digest",
        "hash",
        "place",
        context_start.alias("first_near"),
        F.slice(
            "words", context_start + 1, F.col("place") - context_start + max_length
        ).alias("near"),
    )
    if not is_broadcastable(windows_df):
        # The joins will shuffle, so deduplicate first and materialize to let sampling detect skew
        # from frequently quoted passages.
        candidates_df = materialize(candidates_df.distinct())
    # A fingerprint has only a few distinct extensions, regardless of how many items share it.
    extensions_df = windows_df.select("hash", "lead", "length").distinct()
    candidate_phrases_df = (
        lookup(candidates_df, extensions_df, ["hash"], spread_by=["digest", "place"])
        .withColumn("start", F.col("place") - F.col("lead"))
        .filter(F.col("start") >= 0)
        .withColumn(
            "phrase",
            _extract_phrase("near", F.abs(F.col("start") - F.col("first_near"))),
        )
        .select("digest", "start", "length", "phrase")
    )
    item_phrases_df = windows_df.select("phrase", "item_id")
    return lookup(
        candidate_phrases_df, item_phrases_df, ["phrase"], spread_by=["digest", "start"]
    ).drop("phrase")


def _extract_phrase(words_col: str, start: Column) -> Column:
    return F.array_join(F.slice(words_col, start + 1, F.col("length")), " ")


def _covered_word_positions(spans: Column) -> Column:
    def expand_span(span: Column) -> Column:
        return F.sequence(span["start"], span["start"] + span["length"] - 1)

    return F.sort_array(F.array_distinct(F.flatten(F.transform(spans, expand_span))))


def _positions_to_ranges(places: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            places,
            lambda position, i: ~F.get(places, i + step).eqNullSafe(position + step),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
