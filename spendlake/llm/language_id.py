"""Language identification with a small byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Inference covers every byte of every
text, in batches of fixed-length windows, and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.byte_network import ByteNetwork, train_network
from spendlake.llm.rows import pack_row, unpack_row

UNDETERMINED = "und"

_EXCERPT_BYTES = 1024
_TEXT_BATCH_SIZE = 256
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageClassifier:
    """Language labels and a network with one class per label (None if there are no labels)."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        predictions = [(UNDETERMINED, 0.0)] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if text and _LETTER.search(text)
        ]
        if valid_indices and self.network is not None:
            probabilities = self.network.classify(
                [texts[i].encode() for i in valid_indices]
            )
            for i, row in zip(valid_indices, probabilities):
                predictions[i] = self.languages[row.argmax()], float(row.max())
        return predictions


def train_language_classifier(
    labelled_df: DataFrame, *, max_examples: int = 8000, steps: int = 600, seed: int = 0
) -> LanguageClassifier:
    """Train a classifier to predict `lang` from `text`, skipping rows with no label or no letters.

    The training sample has at most `max_examples` excerpts of 1 KiB, taken at pseudorandom offsets.
    It is deduplicated and stratified, with an equal quota per language. Sampling is based on text
    hashes, so the classifier does not depend on row order or partitioning.
    """
    sample = sorted(
        map(tuple, _sample_excerpts(labelled_df, max_examples, seed).collect())
    )
    examples = {
        language: [bytes(excerpt) for _, excerpt in rows]
        for language, rows in groupby(sample, key=lambda row: row[0])
    }
    network = train_network(list(examples.values()), steps, seed) if examples else None
    return LanguageClassifier(tuple(examples), network)


def _sample_excerpts(labelled_df: DataFrame, max_examples: int, seed: int) -> DataFrame:
    valid_df = labelled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER.pattern)
    ).select(
        "lang",
        F.col("text").cast("binary"),
        F.xxhash64("text", F.lit(seed)).alias("lot"),
    )
    # The sample cannot have more languages than examples, which bounds the collected table.
    language_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("lot").alias("texts"))
        .orderBy(F.desc("texts"), "lang")
        .limit(max_examples)
        .toArrow()
    )
    language_quota = max_examples / max(1, len(language_counts))
    rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("texts")
    num_offsets = F.greatest(F.length("text") - (_EXCERPT_BYTES - 1), F.lit(1))
    excerpt = F.substring(
        "text", F.pmod("lot", num_offsets).cast("int") + 1, _EXCERPT_BYTES
    )
    return (
        valid_df.join(
            F.broadcast(labelled_df.sparkSession.createDataFrame(language_counts)),
            "lang",
        )
        .select("lang", excerpt.alias("excerpt"), rank.alias("rank"))
        .filter(F.col("rank") <= language_quota)
        .distinct()
        .orderBy("rank", "lang")
        .limit(max_examples)
        .drop("rank")
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its probability.

    Null texts and texts without letters get `und` with score 0, as do all texts if the classifier
    had no training data. Ties resolve to the first language in sort order. Rows are classified
    independently, so duplicate rows, nulls in other columns and empty inputs need no special
    handling. Output columns overwrite input columns of the same name.
    """
    prediction_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def iter_predictions(texts: pa.Array) -> Iterator[tuple[str, float]]:
        for offset in range(0, len(texts), _TEXT_BATCH_SIZE):
            yield from classifier.predict(
                texts.slice(offset, _TEXT_BATCH_SIZE).to_pylist()
            )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(list(iter_predictions(texts)), prediction_type)

    predicted_df = docs.select(pack_row(), predict("text").alias("answer")).select(
        "row", "answer.*"
    )
    return unpack_row(predicted_df, prediction_type.names)
