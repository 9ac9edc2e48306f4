"""Allocate exact per-source block quotas to shards, as if all blocks were globally shuffled.

The shards are the leaves of a binary tree. Each node assigns its left subtree a multivariate
hypergeometric sample of its blocks (Sanders et al., ACM TOMS 2018). Each draw is seeded by the
node's position, so every shard computes its allocation independently in O(log n_shards) draws.
"""

from collections.abc import Iterator
from math import gcd

import numpy as np

# The largest population that NumPy's hypergeometric sampler supports.
MAX_BLOCKS = 10**9 - 1


def compute_shard_allocation(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to all preceding shards, and to `shard`."""
    total = int(quotas.sum())
    starts, counts = np.zeros_like(quotas), quotas
    low, high = 0, n_shards
    while high - low > 1:
        mid = (low + high) // 2
        left_size = total * mid // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        if shard < mid:
            counts, high = left_counts, mid
        else:
            starts = starts + left_counts
            counts = counts - left_counts
            low = mid
    return starts, counts


def iter_shard_blocks(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> Iterator[tuple[int, int]]:
    """Yield (source, block index) for each block of `shard`. No two shards get the same block.

    Each shard takes a disjoint range of an affine permutation of each source's blocks.
    """
    starts, counts = compute_shard_allocation(quotas, n_shards, shard, seed)
    for source in np.flatnonzero(counts).tolist():
        quota = int(quotas[source])
        stride, offset = (
            np.random.default_rng([seed, source]).integers(quota, size=2).tolist()
        )
        while gcd(stride, quota) != 1:
            stride += 1
        for position in range(starts[source], starts[source] + counts[source]):
            yield source, (stride * position + offset) % quota
