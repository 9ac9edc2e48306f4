"""Shingling, MinHash signatures and a sequential Bayesian test for pruning candidate pairs."""

from collections.abc import Set
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
from xxhash import xxh32_intdigest

VALUE_TYPE = np.dtype("<u2")

# Batch sizes for hashing shingles and comparing pairs.
_SHINGLE_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH near-duplicate detection with a configurable threshold and recall.

    Two texts are near-duplicates if their shingles have a Jaccard similarity of at least
    `min_percent`. By default, a pair at the threshold shares no band with probability 5e-6 and is
    pruned with probability below `miss_probability`. Both drop quickly above the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_values: int = 6
    batch_values: int = 24
    miss_probability: float = 1e-4
    seed: int = 0

    @property
    def length(self) -> int:
        return self.bands * self.band_values

    def shingles(self, text: bytes) -> set[bytes]:
        """Return ASCII-lowercased word n-grams: one if the text is too short, none if empty."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def are_similar(self, first: Set[bytes], second: Set[bytes]) -> bool:
        num_shared = len(first & second)
        return 100 * num_shared >= self.min_percent * (
            len(first) + len(second) - num_shared
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.length, dtype="u4"
            )
            | 1
        )

    def signature(self, shingles: Set[bytes]) -> bytes:
        """Return the minimum hash under each of `length` permutations, XOR-folded to 16 bits."""
        hashes = (
            np.fromiter(map(xxh32_intdigest, shingles), np.uint32, len(shingles)) | 1
        )
        min_hashes = np.full(self.length, 2**32 - 1, np.uint32)
        for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[offset : offset + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes ^ min_hashes >> 16).astype(VALUE_TYPE).tobytes()

    @cached_property
    def required_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of values compared.

        Under a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its mass above t is P(X <= m) for X ~ Binomial(n + 1, t) (Satuluri and
        Parthasarathy, VLDB 2012). The false-negative budget is split evenly across batches.
        """
        threshold = self.min_percent / 100
        batch_ends = range(self.batch_values, self.length + 1, self.batch_values)
        batch_error_budget = self.miss_probability / len(batch_ends)

        def compute_min_matches(n: int) -> int:
            posteriors = accumulate(
                comb(n + 1, matches)
                * threshold**matches
                * (1 - threshold) ** (n + 1 - matches)
                for matches in range(n)
            )
            return sum(posterior < batch_error_budget for posterior in posteriors)

        return {n: compute_min_matches(n) for n in batch_ends}

    def plausible(
        self, signatures: np.ndarray, pairs: np.ndarray, band: int | None = None
    ) -> np.ndarray:
        """Return the candidate `pairs` (row indices into `signatures`) that pass the Bayesian test.

        Values are compared in batches; the first batch prunes most false positives. If `band` is
        given, pairs that also collide in an earlier band are dropped, as that band handles them.
        """
        retained_pairs = [pairs[:0]]
        for offset in range(0, len(pairs), _PAIR_BATCH_SIZE):
            candidates = pairs[offset : offset + _PAIR_BATCH_SIZE]
            matches = np.zeros(len(candidates), np.int64)
            for batch_end, required in self.required_matches.items():
                batch = signatures[:, batch_end - self.batch_values : batch_end]
                matches += (batch[candidates[:, 0]] == batch[candidates[:, 1]]).sum(
                    axis=1
                )
                candidates = candidates[matches >= required]
                matches = matches[matches >= required]
                if not len(candidates):
                    break
            if band:
                prev_bands = signatures.reshape(-1, self.bands, self.band_values)[
                    :, :band
                ]
                collided = (
                    (prev_bands[candidates[:, 0]] == prev_bands[candidates[:, 1]])
                    .all(axis=2)
                    .any(axis=1)
                )
                candidates = candidates[~collided]
            retained_pairs.append(candidates)
        return np.concatenate(retained_pairs)
