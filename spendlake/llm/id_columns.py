"""Pre-aggregate integer columns within a task and pack them into one binary value for shuffling.

A Spark shuffle row costs tens of bytes, whereas a packed word id costs about two.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

Columns = Sequence[np.ndarray]


def run_starts(columns: Columns) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def sum_by_key(keys: Columns, counts: np.ndarray) -> list[np.ndarray]:
    """Group by `keys` and return the key columns in ascending row order, then the summed counts."""
    composite_key = np.zeros(len(counts), np.int64)
    for key in keys:
        codes = key - _lowest(key)
        if _domain_size(composite_key) * _domain_size(codes) >= 2**63:
            composite_key = _ranks(composite_key)
            codes = (
                codes
                if _domain_size(composite_key) * _domain_size(codes) < 2**63
                else _ranks(codes)
            )
        composite_key *= _domain_size(codes)
        composite_key += codes
    sort_order = np.argsort(composite_key)
    group_starts = np.flatnonzero(run_starts([composite_key[sort_order]]))
    first_indices = sort_order[group_starts]
    return [
        *(key[first_indices] for key in keys),
        np.add.reduceat(counts[sort_order], group_starts),
    ]


def _lowest(column: np.ndarray) -> int:
    return int(column.min()) if len(column) else 0


def _domain_size(column: np.ndarray) -> int:
    return int(column.max(initial=0)) + 1


def _ranks(column: np.ndarray) -> np.ndarray:
    return np.unique(column, return_inverse=True)[1]


def hash_partition(keys: Columns, n_partitions: int) -> np.ndarray:
    """Return a partition id for each row, using Fibonacci hashing of its `keys`."""
    hashes = np.uint64(0)
    for key in keys:
        hashes = (hashes + key.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(32)).astype(np.int64) % n_partitions


def pack_columns(columns: Columns) -> bytes:
    """Compress each byte plane of each column separately, since high-order bytes are mostly zero.

    Values are stored as offsets from the column minimum, so a constant column needs no data bytes.
    """
    min_values = list(map(_lowest, columns))
    offset_columns = [
        column - min_value for column, min_value in zip(columns, min_values)
    ]
    widths = [
        ((_domain_size(offsets) - 1).bit_length() + 7) // 8
        for offsets in offset_columns
    ]
    header = (
        bytes([len(widths), *widths])
        + np.array([len(columns[0]), *min_values], "<i8").tobytes()
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [compressor.compress(header)]
    for offsets, width in zip(offset_columns, widths):
        for byte_index in range(width):
            chunks.append(
                compressor.compress((offsets >> 8 * byte_index).astype(np.uint8))
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    widths = data[1 : 1 + data[0]]
    n_rows, *min_values = np.frombuffer(
        data, "<i8", 1 + len(widths), 1 + len(widths)
    ).tolist()
    payload = np.frombuffer(data, np.uint8)[len(data) - n_rows * sum(widths) :]
    byte_planes = iter(payload.reshape(sum(widths), n_rows))
    columns = [np.full(n_rows, min_value, np.int64) for min_value in min_values]
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column += next(byte_planes).astype(np.int64) << 8 * byte_index
    return columns
