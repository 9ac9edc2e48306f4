"""Queries that run each operator on a corpus directory and return one result row per input row.

The directory holds `documents` (doc_id, text, lang, source), `benchmark` (item_id, text) and
`pages` (page_id, url, html), each as `<name>.parquet`.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.decontamination import find_contamination
from spendlake.llm.html_extraction import extract_main_text
from spendlake.llm.language_id import identify_languages, train_language_classifier
from spendlake.llm.language_model import train_and_score
from spendlake.llm.licenses import scan_licenses, standard_signatures
from spendlake.llm.minhash import MinHash
from spendlake.llm.mixing import Mix, Source, Weights, mix_sources
from spendlake.llm.near_duplicates import find_near_duplicates
from spendlake.llm.quality import judge_quality
from spendlake.llm.token_counts import count_tokens
from spendlake.llm.warc import read_warc, write_warc
from spendlake.runtime.scratch import new_scratch_path

# License names that are reported at every occurrence, even inside a longer name.
_BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _is_held_out(n_folds: int) -> Column:
    """Return true for documents in one of `n_folds` hash folds. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's main text metrics, filter result and probability of being good."""
    scored = judge_quality(
        read_table(spark, corpus_dir, "documents"), columns=["doc_id"]
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", _is_held_out(3)
    )
    classifier = train_language_classifier(docs.filter(~F.col("held_out")))
    return identify_languages(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability, with a fifth of them held out from training."""
    return train_and_score(read_table(spark, corpus_dir, "documents"), _is_held_out(5))


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, columns=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's MIT, Apache and GPL-family match positions and all license labels."""
    signatures = standard_signatures()
    base_rule_ids = [
        i for i, rule in enumerate(signatures) if rule.pattern.lower() in _BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, corpus_dir, "documents"), signatures).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first"]).alias("first_word"),
        F.array_max(base_detections["first"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive and read back the metadata of its records."""
    archive_dir = archive_dir or new_scratch_path(spark)
    write_warc(read_table(spark, corpus_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a word-bigram similarity of at least 80%."""
    docs = read_table(spark, corpus_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=2), columns=["doc_id"])


def build_standard_mix(docs: DataFrame, columns: list[str] | None = None) -> Mix:
    """Mix 1.5x the corpus word count in at most two epochs, cycling source weights 5, 2 and 1."""

    def assign_weights(sources: list[Source]) -> Weights:
        return dict(zip(sources, cycle((5, 2, 1))))

    return mix_sources(
        docs, assign_weights, total_share=1.5, max_epochs=2, columns=columns
    )


def mixed_words(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the word count the standard mix takes from each document, and its source's target."""
    return build_standard_mix(
        read_table(spark, corpus_dir, "documents"), ["doc_id"]
    ).accounts


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's extracted main text and its length in characters."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer_path: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds `max_tokens`."""
    token_counts = count_tokens(
        read_table(spark, corpus_dir, "documents"), tokenizer_path
    )
    over_limit = (F.col("n_tokens") > max_tokens).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
