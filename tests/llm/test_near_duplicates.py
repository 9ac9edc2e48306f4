import random

import numpy as np
import pytest

from spendlake.llm.crowds import find_prunable_members
from spendlake.llm.minhash import VALUE_TYPE, MinHash
from spendlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spendlake.llm.queries import near_duplicate_groups
from spendlake.plain_sql import load_statement
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support.compare import assert_matches_sql, sorted_rows


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(("shared", "survivors"), [(80, 500), (50, 0)])
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(shared, survivors):
    minhash = MinHash(shingle_words=1)
    num_unique = (100 - shared) // 2
    texts = [
        make_numbered_words(start, start + shared + num_unique, f"p{pair}-")
        for pair in range(500)
        for start in (0, num_unique)
    ]
    signatures = b"".join(
        minhash.signature(minhash.shingles(text.encode())) for text in texts
    )
    signatures = np.frombuffer(signatures, VALUE_TYPE).reshape(len(texts), -1)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    assert (
        len(minhash.plausible(signatures, np.arange(1000).reshape(-1, 2))) == survivors
    )


def test_skewed_buckets_and_transitive_chains_match_all_pairs_reference(
    spark, tmp_path
):
    rng = random.Random(5)

    def make_variant(num_edits):
        words = make_numbered_words(0, 60).split()
        for i in rng.sample(range(0, 60, 3), num_edits):
            words[i] = f"edit{i}"
        return " ".join(words)

    variants = [make_variant(rng.randrange(1, 9)) for _ in range(700)]
    chain = [make_numbered_words(start, start + 50, "c") for start in range(0, 200, 5)]
    corpus_dir = write_corpus(
        tmp_path, documents=enumerate(variants + chain[::-1] + variants[:1] * 100)
    )
    result_df = near_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(result_df, load_statement("near_duplicate_groups"), corpus_dir)


def get_pruned_texts(spark, groups):
    """Return the texts pruned by the similarity bound when all groups share one LSH bucket."""
    members = [(group, text) for group, texts in enumerate(groups) for text in texts]
    rows = [
        (0, 0, node, group, text.encode()) for node, (group, text) in enumerate(members)
    ]
    bucket_df = spark.createDataFrame(
        rows, "bucket long, band int, node long, group long, text binary"
    )
    prunable_df = find_prunable_members(
        bucket_df.drop("text"), bucket_df["node", "text"], MinHash(shingle_words=1)
    )
    return {members[node][1] for (node,) in sorted_rows(prunable_df, "node")}


def test_similarity_bound_keeps_only_template_variants_that_can_match(spark):
    suffix_lengths = {"a": 10, "b": 10, "c": 11, "d": 40}
    texts = [
        f"{make_numbered_words(0, 80)} {make_numbered_words(0, size, name)}"
        for name, size in suffix_lengths.items()
    ]
    assert get_pruned_texts(spark, [[text] for text in texts]) == set(texts[2:])


def test_similarity_bound_separates_similar_near_duplicate_groups(spark, large_plans):
    groups = [
        [
            f"{make_numbered_words(0, 80)} {make_numbered_words(0, 10, name)} {name}-{i}"
            for i in range(20)
        ]
        for name in "ab"
    ]
    assert get_pruned_texts(spark, groups) == {*groups[0], *groups[1]}


def test_finds_all_near_duplicates_among_many_template_variants(spark, tmp_path):
    def fill_template(variant_id, num_words):
        return f"{make_numbered_words(0, 100)} {make_numbered_words(0, num_words, f'{variant_id}-')}"

    texts = [fill_template(i, 13 + i % 5) for i in range(900)]
    longer_texts = [fill_template(i, 36 + i % 13) for i in range(0, 900, 15)]
    corpus_dir = write_corpus(tmp_path, documents=enumerate(texts + longer_texts))
    result_df = near_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(result_df, load_statement("near_duplicate_groups"), corpus_dir)


def test_applies_exact_similarity_threshold_to_full_text(spark):
    shared_prefix = prose(1, 50_000)
    texts = [
        *(make_numbered_words(0, 100, "a"), make_numbered_words(0, 80, "A")),
        *(make_numbered_words(0, 100, "b"), make_numbered_words(0, 79, "b")),
        *(
            f"{shared_prefix} {make_numbered_words(0, 50_000, variant)}"
            for variant in "xy"
        ),
    ]
    components_df = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(shingle_words=1)
    )
    groups = sorted_rows(components_df, "doc_id", "component_id")
    assert [group for _, group in groups] == [0, 0, 2, 3, 4, 5]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1)),
        (3, prose(1)),
        (4, prose(1) + " more"),
        (5, None),
        (6, ""),
        (None, "a"),
    ]
    docs_df = with_extra_columns(
        make_df(spark, "documents", rows), "kept", "digest", "group", "row"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 3, 5, 6)
    ]


def test_tie_break_for_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(1, "a b", "en", source) for source in ("web", "books", None)]
    forward, backward = (
        drop_near_duplicates(
            make_df(spark, "documents", ordered_rows).coalesce(1)
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert len(forward) == 1 and forward == backward
