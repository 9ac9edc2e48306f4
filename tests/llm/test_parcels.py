from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendlake.llm import parcels
from spendlake.llm.id_columns import pack_columns, sum_by_key, unpack_columns
from spendlake.llm.parcels import MESSAGE_SCHEMA, Route, iter_message_chunks

WIDE_INTEGERS = st.integers(-(2**61), 2**61) | st.integers(0, 2)
ROWS = st.lists(
    st.tuples(WIDE_INTEGERS, WIDE_INTEGERS, WIDE_INTEGERS, st.integers(-9, 9)),
    max_size=30,
)


def as_columns(rows):
    return list(np.array(rows, np.int64).reshape(-1, 4).T)


def as_rows(columns):
    return list(zip(*(column.tolist() for column in columns)))


def totals(rows):
    sums = Counter()
    for *key, amount in rows:
        sums[tuple(key)] += amount
    return sorted((*key, amount) for key, amount in sums.items())


@given(ROWS)
def test_packing_round_trips_negative_wide_constant_and_empty_columns(rows):
    assert as_rows(unpack_columns(pack_columns(as_columns(rows)))) == rows


@given(ROWS)
def test_sum_by_key_is_exact_for_any_key_width(rows):
    *keys, amounts = as_columns(rows)
    assert as_rows(sum_by_key(keys, amounts)) == totals(rows)


@pytest.mark.parametrize(
    ("addresses", "relays"),
    [(0, ()), (1024, ()), (1025, (33,)), (12_000_000, (229, 229**2))],
)
def test_route_uses_minimum_hops_for_destination_count(addresses, relays):
    assert Route.to(addresses).relays == relays


def test_routing_preserves_totals_with_bounded_message_count(spark, monkeypatch):
    monkeypatch.setattr(parcels, "_FAN_OUT", 6)
    num_senders, num_destinations = 40, 200
    route = Route.to(num_destinations)

    def make_columns(sender):
        rng = np.random.default_rng(sender)
        # Use sparse destination IDs and simulate skew by sending a third of the rows to one ID.
        destinations = (
            np.maximum(rng.integers(-num_destinations // 2, num_destinations, 2000), 0)
            << 32
        )
        return [destinations, rng.integers(50, size=2000), rng.integers(-5, 5, 2000)]

    def send(batches):
        for batch in batches:
            yield from (
                route.send(make_columns(sender)) for sender in batch["id"].to_pylist()
            )

    messages = route.relay(
        spark.range(num_senders).mapInArrow(send, MESSAGE_SCHEMA)
    ).toArrow()
    received = (
        (destination, *row)
        for destination, columns in iter_message_chunks(messages.to_batches())
        for row in as_rows(columns)
    )
    sent = (
        row for sender in range(num_senders) for row in as_rows(make_columns(sender))
    )
    assert totals(received) == totals(sent) and len(messages) <= 2 * num_destinations
