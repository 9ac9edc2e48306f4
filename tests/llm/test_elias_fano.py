import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.llm.elias_fano import EliasFano, PackedIntegers
from spendlake.llm.id_columns import pack_columns, sum_by_key, unpack_columns
from spendlake.llm.ngram_trie import NOT_FOUND, TrieLevel

NUMBERS = st.integers(0, 50) | st.integers(0, 2**45)
NO_DEADLINE = settings(deadline=None, database=None)


@NO_DEADLINE
@given(st.lists(st.integers(-(2**50), 2**50)))
def test_packed_integers_round_trip(values):
    packed = PackedIntegers(PackedIntegers.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@NO_DEADLINE
@given(st.lists(NUMBERS, min_size=1, max_size=300), st.lists(NUMBERS))
def test_access_and_successor_match_sorted_array(values, extra_targets):
    values = np.sort(values)
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.array([*values, *extra_targets])
    positions, is_exact_match = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_bits_per_value_stay_within_log2_mean_gap_plus_overhead():
    values = np.cumsum(np.random.default_rng(0).integers(2048, size=100_000))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 10 + 2.1


def test_trie_level_finds_only_children_of_each_parent():
    nodes = [(0, 0), (0, 7), (2, 1), (2, 2), (2, 30), (3, 0)]
    level = TrieLevel(TrieLevel.encode(5, *map(np.array, zip(*nodes))))
    queries = [
        (parent, word)
        for parent in range(NOT_FOUND, 5)
        for word in range(45)
        for _ in "ab"
    ]
    expected = [nodes.index(node) if node in nodes else NOT_FOUND for node in queries]
    assert level.children(*map(np.array, zip(*queries))).tolist() == expected


@NO_DEADLINE
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_sum_by_key_result_round_trips_through_packing(rows):
    keys = list(np.array(rows * 2, np.int64).reshape(-1, 3).T)
    columns = unpack_columns(
        pack_columns(sum_by_key(keys, np.ones(2 * len(rows), np.int64)))
    )
    assert list(zip(*columns)) == [
        (*row, 2 * rows.count(row)) for row in sorted(set(rows))
    ]
