"""The levels of an Elias-Fano trie of word ids (Pibiri and Venturini, SIGIR 2017)."""

from collections.abc import Sequence

import numpy as np

from spendlake.llm.elias_fano import EliasFano, PackedIntegers, join_parts, split_parts
from spendlake.llm.id_columns import run_starts

NOT_FOUND = -1

# Probabilities are quantised to integer steps on a log10 scale, using about ten bits with under 1%
# error. All shards use the same step size, and integer sums are exact in any order.
STEPS_PER_DECADE = 128


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * STEPS_PER_DECADE).astype(np.int64)


class TrieLevel:
    """The trie nodes at one depth, sorted by parent and word id.

    `pointers` holds the start offset of each parent's children. In `words`, each id is offset by
    the last value of the preceding parents' children, so both sequences are monotonic and can be
    Elias-Fano encoded.
    """

    def __init__(self, encoded: np.ndarray) -> None:
        pointers, words, *values = split_parts(encoded)
        self.pointers = EliasFano(pointers)
        self.words = EliasFano(words)
        self.values = [PackedIntegers(column) for column in values]

    @staticmethod
    def encode(
        parent_count: int,
        parents: np.ndarray,
        ids: np.ndarray,
        values: Sequence[np.ndarray] = (),
    ) -> np.ndarray:
        """Encode distinct, sorted nodes with any number of quantised values each."""
        pointers = np.r_[0, np.cumsum(np.bincount(parents, minlength=parent_count))]
        deltas = np.where(run_starts([parents]), ids + 1, np.diff(ids, prepend=0))
        sequences = map(EliasFano.encode, (pointers, np.r_[0, np.cumsum(deltas)]))
        return join_parts([*sequences, *map(PackedIntegers.encode, values)])

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word id) pair, or `NOT_FOUND`.

        Consecutive duplicate pairs are looked up only once.
        """
        is_new_pair = run_starts([parents, ids])
        parents = parents[is_new_pair]
        ids = ids[is_new_pair]
        valid_indices = np.flatnonzero(parents != NOT_FOUND)
        is_new_parent = run_starts([parents[valid_indices]])
        contexts = parents[valid_indices[is_new_parent]]
        context_indices = np.cumsum(is_new_parent) - 1
        bases = self.words[self.pointers[contexts]]
        ends = self.pointers[contexts + 1]
        positions, is_exact = self.words.successor(
            bases[context_indices] + ids[valid_indices] + 1
        )
        is_child = is_exact & (positions <= ends[context_indices])
        nodes = np.full(len(parents), NOT_FOUND)
        nodes[valid_indices[is_child]] = positions[is_child] - 1
        return nodes[np.cumsum(is_new_pair) - 1]
