import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlake.llm.language_model import (
    SMOOTHING,
    load_language_model,
    score_texts,
    train_and_score,
    train_language_model,
)
from spendlake.llm.ngram_trie import STEPS_PER_DECADE
from spendlake.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    prose,
    split_on_whitespace,
    with_extra_columns,
)

END_TOKEN = ""


def trigrams(text):
    tokens = [None, END_TOKEN, *split_on_whitespace(ascii_lower(text)), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """In-memory reference implementation of the smoothed trigram model."""

    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.tokens = len(ngrams)
        self.words = {ngram[2] for ngram in ngrams}

    def base(self, word):
        return (self.counts[word,] + 0.5) / (self.tokens + 0.5 * (len(self.words) + 1))

    def probability(self, u, v, w):
        counts = self.counts
        prior = SMOOTHING * (1 + counts[v,]) ** 0.8
        bigram_prob = (counts[v, w] + prior * self.base(w)) / (counts[v,] + prior)
        if u is None:
            return bigram_prob
        prior = SMOOTHING * (1 + counts[u,] * counts[v,] / self.tokens) ** 0.8
        return (counts[u, v, w] + prior * bigram_prob) / (counts[u, v] + prior)


def make_random_text(seed, num_words):
    return " ".join(random.Random(seed).choices("A a b c d e".split(), k=num_words))


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceModel([make_random_text(seed, seed) for seed in range(20)])
    for context in [
        (None, END_TOKEN),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("new", "a"),
        ("a", "new"),
    ]:
        total = sum(model.probability(*context, word) for word in [*model.words, "new"])
        assert total == pytest.approx(1)


def test_scores_match_reference_model_across_shards_and_blocks(spark, large_plans):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(make_random_text(i, i) for i in range(30)),
        *map(prose, range(9)),
    ]
    texts.append(prose(3, 60_000))
    reference = ReferenceModel([text for i, text in enumerate(texts) if i % 4])
    is_held_out = F.col("doc_id") % 4 == 0
    scored_df = train_and_score(
        make_documents_df(spark, texts), is_held_out, shard_tokens=9000, block_bytes=900
    )
    for row, text in zip(scored_df.orderBy("doc_id").collect(), texts, strict=True):
        ngrams = trigrams(text)
        num_known = sum(word in reference.words for *_, word in ngrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            num_known,
            reference.tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(reference.base(ngram[2])) for ngram in ngrams)
        )
        expected_score = sum(
            math.log10(reference.probability(*ngram)) for ngram in ngrams
        )
        assert row.score == pytest.approx(
            expected_score, abs=len(ngrams) / STEPS_PER_DECADE
        )


def test_saved_model_scores_are_independent_of_shard_count(spark, tmp_path):
    training_df = make_documents_df(
        spark, [make_random_text(seed, 9) for seed in range(12)]
    )
    train_language_model(training_df, str(tmp_path / "a model"), shard_tokens=3)
    docs_df = with_extra_columns(
        make_documents_df(spark, [make_random_text(9, 50), None]),
        "score",
        "held_out",
        "block",
    )
    models = load_language_model(
        spark, str(tmp_path / "a model")
    ), train_language_model(training_df)
    multi_shard_scores, single_shard_scores = (
        sorted(score_texts(docs_df, model).collect()) for model in models
    )
    assert [model.shards for model in models] == [
        41,
        1,
    ] and multi_shard_scores == single_shard_scores


def test_multi_hop_routing_does_not_change_scores(spark, monkeypatch):
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, *map(prose, range(40)), *[make_random_text(1, 90)] * 20],
    )

    def collect_scores():
        is_held_out = F.col("doc_id") % 4 == 0
        return sorted(
            train_and_score(
                docs_df, is_held_out, shard_tokens=300, block_bytes=3000
            ).collect()
        )

    single_hop_scores = collect_scores()
    monkeypatch.setattr("spendlake.llm.parcels._FAN_OUT", 3)
    monkeypatch.setattr("spendlake.llm.parcels._LOAD_ROWS", 100)
    assert collect_scores() == single_hop_scores


def test_model_without_training_data_scores_zero(spark):
    (row,) = train_and_score(make_documents_df(spark, ["a b"]), F.lit(True)).collect()
    assert tuple(row) == (0, True, 3, 0, 0, 0.0, 0.0)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out_df.agg(F.avg(F.expr("int(score > base_score)"))).first()[0] > 0.9
