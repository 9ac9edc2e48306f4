"""Test the iterative and combinatorial operators against brute-force results."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from spendlake.operators import set_similarity
from spendlake.operators.clipping import clip_outliers
from spendlake.operators.components import connected_components
from spendlake.operators.itemsets import frequent_itemsets
from tests.support.brute_force import reference_sigma_clip
from tests.support.compare import rows_of, sorted_rows


def test_long_chains_hubs_and_cycles_each_form_one_component(spark):
    chain = Random(0).sample(range(200), 200)
    hub_edges = [(999, spoke) for spoke in range(300, 500)]
    edges = [*pairwise(chain), *hub_edges, (600, 601), (601, 600), (700, 700)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in range(301, 500)),
        (601, 600),
        (999, 300),
    ]


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = Random(0)
    baskets = [
        (sorted({"a", *rng.sample("bcdefg", rng.randint(0, 4))}), rng.randint(1, 3))
        for _ in range(60)
    ]
    support_counts = Counter()
    for items, weight in baskets:
        for size in range(1, len(items) + 1):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))
    expected = sorted(
        (list(itemset), n) for itemset, n in support_counts.items() if n >= 6
    )
    assert max(len(itemset) for itemset, _ in expected) >= 4
    baskets_df = spark.createDataFrame(baskets, "items array<string>, weight bigint")
    assert sorted_rows(frequent_itemsets(baskets_df, 6)) == expected


@pytest.mark.parametrize(
    ("min_similarity", "min_size"),
    [(Fraction("0.8"), 8), (Fraction("0.5"), 1), (Fraction(1), 3)],
)
def test_similar_sets_match_brute_force_jaccard(
    spark, monkeypatch, min_similarity, min_size
):
    monkeypatch.setattr(set_similarity, "_TILE_ROWS", 2)
    rng, sets = Random(0), {}
    for size in (1, 3, 8, 10, 15, 16, 19, 31, 33, 70):
        original = rng.sample(range(90), size)
        for variant in range(12):
            changes = range(rng.randint(0, size // 4 + 1) if variant > 3 else 0)
            dropped = {rng.choice(original) for _ in changes}
            added = {rng.randrange(90) for _ in changes if variant % 2}
            sets[f"{size}-{variant}"] = set(original) - dropped | added
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) >= min_similarity * len(x | y)
    ]
    memberships = [(owner, item) for owner, items in sets.items() for item in items] * 2
    memberships_df = spark.createDataFrame(memberships, "owner string, item int")
    assert (
        sorted_rows(
            set_similarity.similar_sets(memberships_df, min_similarity, min_size)
        )
        == expected
    )


def test_sigma_clipping_is_exact_at_threshold_and_for_large_values(spark, both_plans):
    groups = {
        "exactly three sigmas": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "more passes than allowed": [
            *range(40),
            *(10**power for power in range(3, 10)),
        ],
        "huge": [10**21 + offset for offset in range(30)] + [9 * 10**21, 10**21 + 100],
        None: [*range(25), *range(25), 1000],
    }
    rows = [(key, Decimal(value)) for key, group in groups.items() for value in group]
    prices_df = spark.createDataFrame(rows, "key string, price decimal(22,0)")
    result_df = clip_outliers(
        prices_df, ["key"], F.col("price"), sigmas=3, max_passes=3
    )
    expected = set()
    for key, group in groups.items():
        inliers, passes = reference_sigma_clip(group, sigmas=3, max_passes=3)
        expected.add(
            (
                key,
                len(group),
                len(inliers),
                passes,
                sum(inliers),
                min(inliers),
                max(inliers),
            )
        )
    assert set(rows_of(result_df)) == expected
