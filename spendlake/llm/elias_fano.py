"""Compressed integer sequences that support vectorized queries in place.

Each structure is a flat array of 64-bit words, so memory-mapped files can be used without decoding.
"""

from collections.abc import Sequence

import numpy as np

# For each byte, the positions of its set bits in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)

# Store the word index of every 16th set bit. Most other set bits are in that word or the next.
_HINT_SHIFT = 4


def join_parts(parts: Sequence[Sequence[int] | np.ndarray]) -> np.ndarray:
    """Concatenate word arrays, prefixed by a header with their count and lengths."""
    header = [len(parts), *map(len, parts)]
    return np.concatenate([np.asarray(part, np.int64) for part in (header, *parts)])


def split_parts(words: np.ndarray) -> list[np.ndarray]:
    """Return views of the arrays concatenated by `join_parts`."""
    header_size = 1 + words[0]
    return np.split(words[header_size:], np.cumsum(words[1 : header_size - 1]))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into words, adding a padding word so reads can safely run past the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 + -len(packed) % 8)).view(np.int64)


class PackedIntegers:
    """Bit-packed integers using the minimum width for their range, up to 56 bits each."""

    def __init__(self, words: np.ndarray) -> None:
        (self._lowest, self._width), bits = split_parts(words)
        self._word_at_byte = np.ndarray(bits.nbytes - 7, np.int64, bits, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype(np.int64)
        width = max(1, int(offsets.max(initial=0)).bit_length())
        value_bytes = offsets.view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return join_parts([[min_value, width], _pack_bits(bits.ravel())])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offset = positions * self._width
        return (
            self._word_at_byte[bit_offset >> 3] >> (bit_offset & 7)
            & (1 << self._width) - 1
        ) + self._lowest


class _SelectIndex:
    """Finds the n-th set bit of a bit vector."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        popcounts = np.bitwise_count(words.view(np.uint64)).astype(np.int64)
        self._through = np.cumsum(popcounts)
        self._before = self._through - popcounts
        self._hints = self._word_of(np.arange(0, self._through[-1], 1 << _HINT_SHIFT))

    def _word_of(self, ranks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._through, ranks, side="right")

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_index = self._hints[ranks >> _HINT_SHIFT]
        word_index += ranks >= self._through[word_index]
        hint_misses = np.flatnonzero(ranks >= self._through[word_index])
        word_index[hint_misses] = self._word_of(ranks[hint_misses])
        word = self._words[word_index]
        rank = ranks - self._before[word_index]
        position = word_index << 6
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(word & (1 << half_width) - 1)
            in_upper_half = rank >= lower_popcount
            rank -= lower_popcount * in_upper_half
            shift = in_upper_half * np.uint8(half_width)
            word >>= shift
            position += shift
        return position + _SET_BIT_POSITIONS.take((word & 255) << 3 | rank)


class EliasFano:
    """A non-empty, non-decreasing sequence stored in about 2 + log2(max / length) bits per value.

    The low bits of each value are bit-packed. The high bits select a bucket, and buckets are
    unary-encoded: a zero starts each bucket, followed by a one for each value in it.
    """

    def __init__(self, words: np.ndarray) -> None:
        (self._low_width, self._buckets), low_bits, high_bits = split_parts(words)
        self._low = PackedIntegers(low_bits)
        self._ones = _SelectIndex(high_bits)
        self._zeros = _SelectIndex(~high_bits)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        n_buckets = (int(values[-1]) >> low_width) + 1
        high_bits = np.zeros(len(values) + n_buckets, bool)
        high_bits[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        low_bits = PackedIntegers.encode(values & (1 << low_width) - 1)
        return join_parts([[low_width, n_buckets], low_bits, _pack_bits(high_bits)])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bucket = self._ones.select(positions) - positions - 1
        return bucket << self._low_width | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target and whether it is an exact match."""
        bucket = np.minimum(targets >> self._low_width, self._buckets)
        low_bits = targets & (1 << self._low_width) - 1
        starts = self._zeros.select(bucket) - bucket
        ends = self._zeros.select(bucket + 1) - bucket - 1
        is_exact = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            lower, upper = starts[active], ends[active]
            middle = (lower + upper) >> 1
            difference = self._low[middle] - low_bits[active]
            is_exact[active[difference == 0]] = True
            starts[active] = lower = np.where(difference < 0, middle + 1, lower)
            ends[active] = upper = np.where(difference < 0, upper, middle)
            active = active[lower < upper]
        return starts, is_exact
