import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlake.llm.quality import fit_label_model, judge_quality
from spendlake.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    split_on_whitespace,
    with_extra_columns,
)
from tests.support.compare import sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(["a", "<b>", "a\n"], k=size))
            for size in range(0, 400, 9)
        ),
        prose(1, 100_000) + " " + prose(1, 500) + " spam" * 100_000,
    ]
    actual = sorted_rows(
        judge_quality(make_documents_df(spark, texts)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == [(doc_id, *measure(text)) for doc_id, text in enumerate(texts)]


def test_base_filter_threshold_boundaries(spark):
    def make_text_with_repeats(repeated_words, total_words):
        passage = [f"r{i}" for i in range(repeated_words // 2)]
        return " ".join(
            passage + [f"w{i}" for i in range(total_words - repeated_words)] + passage
        )

    texts = [
        prose(1, 19),
        prose(1, 20),
        make_text_with_repeats(30, 100),
        make_text_with_repeats(30, 99),
        None,
    ]
    results = sorted_rows(
        judge_quality(make_documents_df(spark, texts)), "doc_id", "base_failed", "kept"
    )
    assert [failed for _, failed, _ in results] == [True, False, False, True, True]
    assert not any(failed and kept for _, failed, kept in results)


def test_label_model_learns_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.75, 0.6)

    def sample_votes(true_label):
        return tuple(
            (
                0
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        )

    pattern_counts = Counter(
        sample_votes(1 if rng.random() < 0.7 else -1) for _ in range(40_000)
    )
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_tolerates_single_negative_vote_but_rejects_low_quality_text(spark):
    # The low-quality texts are synthetic.
    song = "\n".join(f"{prose(verse, 30)}\nOh my." for verse in range(8))
    low_quality_texts = [
        prose(1).replace(" ", "$$$ "),
        prose(2).upper().replace(" ", "!! "),
    ]
    docs_df = make_documents_df(
        spark, [song, *low_quality_texts, *map(prose, range(50))]
    )
    song, spam, all_caps, *clean_rows = (
        judge_quality(docs_df).orderBy("doc_id").collect()
    )
    assert (song.objections, song.kept) == (["duplicate_lines"], True)
    assert not (spam.base_failed or spam.kept or all_caps.base_failed or all_caps.kept)
    assert all(row.kept for row in clean_rows)


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "good"
    )
    verdicts_df = (
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rates = dict(
        verdicts_df.groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [prose(1)]), "KEPT", "words", "votes", "row", "a.b"
    )
    (row,) = judge_quality(docs_df).collect()
    assert (row.kept, row.words, row.votes, row.row) == (True, "words", "votes", "row")
    assert row["a.b"] == "a.b" and "KEPT" not in row.asDict()
