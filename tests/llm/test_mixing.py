import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spendlake.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    find_closest_subset_sum,
)
from spendlake.llm.queries import mixed_words
from spendlake.llm.splitting_tree import iter_shard_blocks, compute_shard_allocation
from spendlake.runtime.session import overriding
from tests.llm.corpus import make_df, with_extra_columns, write_corpus
from tests.support.compare import sorted_rows
from tests.support.settings import LARGE_TABLE_CONF


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 40, "c": 150, "d": 100}
    weights = {"a": 5, "b": 2, "c": 1}
    assert compute_capped_targets(sizes, weights, 0.5, 2) == {
        "a": 20,
        "b": 80,
        "c": 50,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 9, 2) == {
        "a": 20,
        "b": 80,
        "c": 300,
        "d": 0,
    }
    with pytest.raises(ValueError):
        compute_capped_targets(sizes, {"a": -1}, 1, 1)


def test_shards_are_balanced_and_cover_each_block_once():
    quotas = np.array([60, 0, 1, 37])
    shards = [list(iter_shard_blocks(quotas, 7, shard, seed=1)) for shard in range(7)]
    assert [len(blocks) for blocks in shards] == [14] * 7
    assert sorted(sum(shards, [])) == [
        (s, b) for s, n in enumerate(quotas) for b in range(n)
    ]


def test_shard_allocation_is_hypergeometric():
    samples = [
        compute_shard_allocation(np.array([30, 70]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(20 * 0.3, rel=0.02)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.08)


def test_closest_subset_sum_matches_brute_force():
    sizes = [40, 7, 7, 300, 22]
    subset_sums = {
        sum(subset) for count in range(6) for subset in combinations(sizes, count)
    }
    for target in range(400):
        total = sum(sizes[i] for i in find_closest_subset_sum(sizes, target))
        assert total == min(
            subset_sums, key=lambda candidate: (abs(candidate - target), candidate)
        )


def test_mix_meets_targets_and_is_independent_of_query_plan(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(60), None, "aab"[i % 3]) for i in range(600)]

    def build_mix(docs_df):
        weights = {"a": 1, "b": 1}
        return mix_sources(
            docs_df, weights, max_epochs=2, block_documents=16, blocks_per_shard=10
        )

    mix = build_mix(make_df(spark, "documents", rows))
    samples = mix.rows.collect()
    doc_stats = mix.accounts.collect()
    sample_counts = Counter(sample.doc_id for sample in samples)
    assert all(
        row.taken == row.size * sample_counts[row.doc_id] <= 2 * row.size
        for row in doc_stats
    )
    for source in "ab":
        source_rows = [row for row in doc_stats if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=3
        )
    shard_sizes = Counter(sample.shard for sample in samples)
    assert (
        len({(sample.shard, sample.position) for sample in samples}) == len(samples)
        and len(shard_sizes) >= 4
    )
    assert all(sample.position < shard_sizes[sample.shard] for sample in samples)

    with overriding(spark, LARGE_TABLE_CONF):
        assert set(
            build_mix(make_df(spark, "documents", rows[::-1])).rows.collect()
        ) == set(samples)


def test_weights_sources_in_code_point_order_nulls_last_and_counts_duplicates(
    spark, tmp_path
):
    sources = ["Z", "a", "é", None]
    rows = [(i, "one", None, source) for i, source in enumerate(sources)] * 150 + [
        (9, None)
    ]
    doc_stats_df = mixed_words(spark, write_corpus(tmp_path, documents=rows))
    totals_df = doc_stats_df.groupBy("doc_id", "source_size", "target").sum("taken")
    assert sorted_rows(totals_df) == [
        (0, 150, 300.0, 300),
        (1, 150, 200.0, 200),
        (2, 150, 100.0, 100),
        (3, 150, 300.0, 300),
        (9, 150, 300.0, 0),
    ]


def test_keeps_long_document_intact_and_handles_column_name_collisions(spark):
    docs_df = make_df(spark, "documents", [(1, "w " * 500_000, None, "a")])
    mix = mix_sources(
        with_extra_columns(docs_df, "size", "lot", "row_no", "row"),
        {"a": 1},
        total_share=0.9,
    )
    assert sorted_rows(mix.rows, "size", "lot", "row", "shard") == [
        (500_000, "lot", "row", 0)
    ]
