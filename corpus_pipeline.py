"""Pipeline that turns raw documents into a shuffled training mix.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains
`documents.parquet` and `benchmark.parquet`. All stages except the last only filter rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake import llm
from spendlake.llm.queries import read_table, build_standard_mix
from spendlake.llm.rows import pack_row
from spendlake.llm.text import digest
from spendlake.operators.joins import lookup
from spendlake.runtime.scratch import materialize, materialize_with_cleanup

# Language predictions below this probability are considered ambiguous.
MIN_LANGUAGE_SCORE = 0.4


def _select_filter_inputs(docs: DataFrame) -> DataFrame:
    """Select the filter inputs, packing the record into `row` so filters cannot overwrite it."""
    return docs.select("doc_id", "text", pack_row())


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are null, too short, too repetitive or probably junk."""
    hashed_docs = _select_filter_inputs(docs).withColumn("digest", digest("text"))
    quality_results = llm.judge_quality(hashed_docs, columns=["digest"])
    rejected = materialize(
        quality_results.filter(~F.col("kept")).select("digest").distinct()
    )
    accepted_docs = lookup(
        hashed_docs, rejected, ["digest"], "left_anti", spread_by=["doc_id"]
    )
    return accepted_docs.select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that have no letters or no confident language prediction.

    The classifier is trained on the documents' own labels. If there are no labels, all documents
    are kept.
    """
    classifier = llm.train_language_classifier(docs)
    if not classifier.languages:
        return docs
    predictions = llm.identify_languages(_select_filter_inputs(docs), classifier)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return llm.drop_near_duplicates(docs, llm.MinHash(shingle_words=5, min_percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents in which at least 5% of the text overlaps the benchmark."""
    flagged = llm.find_contamination(
        _select_filter_inputs(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with its `size`, `epoch`, `shard` and `position`."""
    return build_standard_mix(docs).rows


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
