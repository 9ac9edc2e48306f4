"""Shuffle integer rows as packed messages that stay large at any scale.

A row consists of a destination address, one or more keys and a value. Values with the same address
and keys are summed at each hop.

A message's overhead equals that of about a thousand rows. If every sender built one message per
address, the message count would grow quadratically with the data. With many addresses, rows are
therefore routed through relays, each of which collects and repacks the rows for a subset of the
addresses. Three shuffles reach a billion addresses. Routing depends only on the address, so it is
deterministic across task retries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.llm.id_columns import (
    Columns,
    pack_columns,
    run_starts,
    hash_partition,
    sum_by_key,
    unpack_columns,
)

MESSAGE_SCHEMA = "address long, content binary"

# Approximate limits on the rows a task holds in memory and the messages it packs them into.
_LOAD_ROWS = 2**20
_FAN_OUT = 2**10

_MESSAGE_ARROW_SCHEMA = pa.schema({"address": pa.int64(), "content": pa.binary()})


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan. `relays` holds the number of relays at each intermediate hop."""

    relays: tuple[int, ...]

    @classmethod
    def to(cls, n_addresses: int) -> "Route":
        """Return the shortest route to `n_addresses` addresses, which need not be consecutive."""
        n_hops = next(n_hops for n_hops in count(1) if _FAN_OUT**n_hops >= n_addresses)
        fan_out = math.ceil(n_addresses ** (1 / n_hops))
        return cls(tuple(fan_out**hop for hop in range(1, n_hops)))

    def send(self, rows: Columns) -> pa.RecordBatch:
        """Sum rows by key and pack them into one message per next-hop relay or final address."""
        if self.relays:
            rows = [hash_partition(rows[:1], self.relays[0]), *rows]
        destinations, first_key, *other_columns = sum_by_key(rows[:-1], rows[-1])
        starts = np.flatnonzero(run_starts([destinations]))
        payloads = [
            pack_columns(
                [
                    np.diff(first_key[start:end], prepend=0),
                    *(column[start:end] for column in other_columns),
                ]
            )
            for start, end in pairwise([*starts, len(destinations)])
        ]
        return pa.record_batch([destinations[starts], payloads], _MESSAGE_ARROW_SCHEMA)

    def relay(self, messages: DataFrame) -> DataFrame:
        """Forward messages from `send` through all relays, so each is keyed by its final address."""
        if not self.relays:
            return messages
        remaining_route = Route(self.relays[1:])
        return remaining_route.relay(
            map_message_chunks(messages, lambda _, rows: remaining_route.send(rows))
        )


def map_message_chunks(
    messages: DataFrame, func: Callable[[int, Columns], pa.RecordBatch]
) -> DataFrame:
    """Shuffle messages by address, and map each `iter_message_chunks` chunk to new messages.

    Chunks are independent, so Spark may split a skewed address across tasks.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, rows in iter_message_chunks(batches):
            yield func(address, rows)

    shuffled = messages.hint("rebalance", "address").sortWithinPartitions("address")
    return shuffled.mapInArrow(process_batches, MESSAGE_SCHEMA)


def iter_message_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Columns]]:
    """Decode messages already grouped by address into (address, rows) chunks of bounded size."""
    messages = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for address, group in groupby(messages, itemgetter("address")):
        payloads = (
            unpack_columns(message["content"])
            for message in group
            if message["content"]
        )
        while rows := _read_next_chunk(payloads):
            yield address, rows


def _read_next_chunk(payloads: Iterator[Columns]) -> Columns:
    parts, n_rows = [], 0
    for deltas, *other_columns in payloads:
        parts.append([np.cumsum(deltas), *other_columns])
        n_rows += len(deltas)
        if n_rows >= _LOAD_ROWS:
            break
    return list(map(np.concatenate, zip(*parts)))
