import random

from spendlake.llm.decontamination import Winnowing, find_contamination
from spendlake.llm.queries import benchmark_contamination
from spendlake.llm.text import split_normalized_words
from spendlake.plain_sql import load_statement
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support.compare import assert_matches_sql, rows_of


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_finds_matches_of_all_window_lengths_despite_hash_ties(spark, tmp_path):
    rng = random.Random(3)

    def make_random_text(num_words, letters):
        return " ".join(rng.choices(letters, k=num_words))

    items = [
        (size, make_random_text(size, "ab" if size > 6 else "cdefg"))
        for size in [*range(1, 16), 40, 90]
    ]
    docs = [
        (i, make_random_text(i, "ab") + " " + make_random_text(i % 9, "cdefg"))
        for i in range(0, 600, 7)
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs + items, benchmark=items)
    result_df = benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(result_df, load_statement("benchmark_contamination"), corpus_dir)


def test_handles_skewed_passage_when_benchmark_is_too_large_to_broadcast(
    spark, tmp_path, large_plans
):
    items = [(i, make_numbered_words("q", 10 * i, 10 * i + 30)) for i in range(5)]
    contaminated_texts = [
        f"{prose(i, i % 40)} {make_numbered_words('q', 8, 26 + i % 3)}"
        for i in range(150)
    ]
    texts = [
        *contaminated_texts,
        *contaminated_texts[:1] * 100,
        *(prose(i) for i in range(20)),
    ]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts), benchmark=items)
    result_df = benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(result_df, load_statement("benchmark_contamination"), corpus_dir)


def test_reports_hit_spans_and_applies_exact_threshold(spark):
    benchmark_df = make_df(
        spark,
        "benchmark",
        [(9, make_numbered_words("q", 0, 30)), (10, make_numbered_words("q", 17, 30))],
    )
    texts = [
        f"{make_numbered_words('w', 0, 247)} {make_numbered_words('Q', 0, 13).replace(' ', ', ')}!",
        f"{make_numbered_words('w', 0, 248)} {make_numbered_words('q', 0, 13)}",
        make_numbered_words("q", 0, 12),
        f"{make_numbered_words('q', 0, 14)} x {make_numbered_words('q', 17, 30)}",
        f"{prose(1, 300_000)} {make_numbered_words('q', 3, 16)}",
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df
    ).orderBy("doc_id")
    assert [
        (row.n_hit, list(map(tuple, row.hit_spans)), row.item_ids, row.contaminated)
        for row in result_df.drop("text").collect()
    ] == [
        (13, [(247, 259)], ["9"], True),
        (13, [(248, 260)], ["9"], False),
        (0, [], [], False),
        (27, [(0, 13), (15, 27)], ["10", "9"], True),
        (13, [(300_000, 300_012)], ["9"], False),
    ]


def test_winnowing_keeps_a_quarter_of_the_hashes(spark):
    words_df = make_documents_df(spark, [prose(1, 8000)]).select(
        split_normalized_words("text").alias("words")
    )
    assert 1800 < Winnowing(13).fingerprints(words_df).filter("is_new").count() < 2200


def test_handles_empty_benchmark_and_column_name_collisions(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, ["a b"]), "n_hit", "digest", "words", "row"
    )
    benchmark_df = with_extra_columns(
        make_df(spark, "benchmark", []), "words", "length", "doc_id"
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert rows_of(result_df, "n_hit", "contaminated", "digest", "row") == [
        (0, False, "digest", "row")
    ]
