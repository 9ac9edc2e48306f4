"""Test operators on skewed data: a third of the rows share one key and another third have a null key.
Results must stay correct, and no single task may receive all rows for a hot key."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spendlake.operators.groups import first_per_key, with_group_aggregates
from spendlake.operators.joins import lookup, top_matching
from spendlake.operators.ordered import (
    with_previous,
    with_running_sums,
    with_total_to_date,
)
from spendlake.operators.sizes import TASK_BYTES
from spendlake.operators.skew import find_hot_keys
from spendlake.runtime.session import overriding
from tests.support.compare import rows_of

ROWS = 1800


@pytest.fixture(autouse=True)
def separate_tasks(spark, large_plans):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN 'key-' || id % 101 END AS key",
        "id * 7 % 23 - 5 AS amount",
        "id % 5 AS day",
    )


@pytest.fixture
def series(rows):
    rows_by_key = defaultdict(list)
    for row in sorted(rows.collect()):
        rows_by_key[row.key].append(row)
    return list(rows_by_key.values())


@pytest.fixture
def names(spark):
    return spark.sql(
        "VALUES ('hot', 'Hot'), ('key-1', 'One'), (NULL, 'None') AS names(key, name)"
    )


def collect_and_assert_balanced(df, column):
    """Assert that ids are unique and no partition is oversized, then return `column` values by id."""
    collected = rows_of(df.select("id", column, F.spark_partition_id()))
    assert len({row_id for row_id, _, _ in collected}) == len(collected)
    assert (
        max(Counter(partition_id for _, _, partition_id in collected).values())
        < ROWS / 3
    )
    return {row_id: value for row_id, value, _ in collected}


def test_detects_only_hot_keys(rows):
    assert set(rows_of(rows.filter(find_hot_keys(rows, ["key"])), "key")) == {
        ("hot",),
        (None,),
    }
    assert find_hot_keys(rows, ["id"]) is None


def test_skips_hot_key_detection_for_small_input(spark, rows):
    with overriding(spark, {TASK_BYTES: "1000000"}):
        assert find_hot_keys(rows, ["key"]) is None


@pytest.mark.parametrize("null_safe", [False, True])
def test_left_lookup_returns_each_row_once(rows, names, null_safe):
    name_by_key = {"hot": "Hot", "key-1": "One"} | ({None: "None"} if null_safe else {})
    joined_df = lookup(
        rows, names, ["key"], "left", spread_by=["id"], null_safe=null_safe
    )
    assert collect_and_assert_balanced(joined_df, "name") == {
        row.id: name_by_key.get(row.key) for row in rows.collect()
    }


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_filtering_lookup_matches_builtin_join(rows, names, how):
    expected = dict(rows_of(rows.join(names, "key", how), "id", "key"))
    assert (
        collect_and_assert_balanced(
            lookup(rows, names, ["key"], how, spread_by=["id"]), "key"
        )
        == expected
    )


@pytest.mark.parametrize("sieve_is_full", [False, True])
def test_finds_top_matches_when_top_ranked_rows_are_unmatched(
    rows, names, monkeypatch, sieve_is_full
):
    if sieve_is_full:
        monkeypatch.setattr("spendlake.operators.joins.sifted", lambda df, *_: df)
    order = [F.asc_nulls_first("key"), "id"]
    top_df = top_matching(rows, {"key": names}, order, 2, spread_by=["id"])
    assert rows_of(top_df, "id", "name") == [(0, "Hot"), (3, "Hot")]


def test_first_per_key(rows, series):
    expected = {min(group, key=lambda row: (row.amount, row.id)) for group in series}
    assert set(first_per_key(rows, ["key"], ["amount", "id"]).collect()) == expected


def test_group_aggregates(rows, series):
    result_df = with_group_aggregates(rows, ["key"], {"size": F.count("*")})
    assert collect_and_assert_balanced(result_df, "size") == {
        row.id: len(group) for group in series for row in group
    }


def test_previous_rows_across_partition_boundaries(rows, series):
    result_df = with_previous(rows, ["key"], ["day", "id"], ["id"])
    expected = {}
    for group in series:
        ids = [row.id for row in sorted(group, key=lambda row: (row.day, row.id))]
        expected |= zip(ids, [None, *ids])
    assert (
        collect_and_assert_balanced(
            result_df, F.col("previous.id").alias("previous_id")
        )
        == expected
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_running_sums_across_partition_boundaries(rows, series, keys):
    result_df = with_running_sums(
        rows, keys, [F.desc("id")], {"so_far": F.col("amount")}
    )
    expected = {}
    for group in series if keys else [sorted(rows.collect())]:
        ids, _, amounts, _ = zip(*reversed(group))
        expected |= zip(ids, accumulate(amounts))
    assert collect_and_assert_balanced(result_df, "so_far") == expected


def test_totals_to_date(rows, series):
    result_df = with_total_to_date(
        rows, ["key"], "day", "amount", "to_date", spread_by=["id"]
    )
    assert collect_and_assert_balanced(result_df, "to_date") == {
        row.id: sum(other.amount for other in group if other.day <= row.day)
        for group in series
        for row in group
    }
