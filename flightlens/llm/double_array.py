"""A double-array trie over word sequences, with vectorized state transitions."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The initial state, and the dead state, which has no outgoing transitions.
ROOT, DEAD = 0, 1

_NUM_LABELS = 256
# Only this many trailing slots are searched for free space when placing a node's children.
_SLOT_SEARCH_LIMIT = 1024


@dataclass(frozen=True, eq=False)
class DoubleArrayTrie:
    """A trie where state ``s`` moves to ``t = base[s] + label`` if ``check[t] == s``.

    Labels are the bytes of a word's index in ``alphabet``. A node therefore spans at most 256
    slots, and the array size stays proportional to the paths however large the alphabet is.
    ``accepting`` holds the final state of each path, in input order.
    """

    alphabet: pa.Array
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    @classmethod
    def of(cls, paths: pa.ListArray) -> DoubleArrayTrie:
        """Build a trie breadth-first from lists of binary words."""
        words = paths.flatten().dictionary_encode()
        word_ids = words.indices.to_numpy()
        lengths = paths.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        states = np.full(len(paths), ROOT)
        allocator = _SlotAllocator()
        edges = []
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            for labels in _to_byte_labels(
                word_ids[offsets[active] + depth], len(words.dictionary)
            ):
                edge_keys, inverse = np.unique(
                    states[active] * _NUM_LABELS + labels, return_inverse=True
                )
                parents, labels = np.divmod(edge_keys, _NUM_LABELS)
                bases = allocator.bases_for(parents, labels)
                edges.append((parents, bases, labels))
                states[active] = (bases + labels)[inverse]
        base, check = (
            np.full(allocator.size, fill_value, np.int32) for fill_value in (0, -1)
        )
        for parents, bases, labels in edges:
            base[parents], check[bases + labels] = bases, parents
        return cls(words.dictionary, base, check, states.astype(np.int32))

    def advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by its word id. A negative id or missing transition gives ``DEAD``."""
        is_valid = word_ids >= 0
        for labels in _to_byte_labels(word_ids, len(self.alphabet)):
            next_states = self.base[states] + labels
            is_valid &= self.check[next_states] == states
            states = next_states
        return np.where(is_valid, states, DEAD)


def _to_byte_labels(word_ids: np.ndarray, alphabet_size: int) -> list[np.ndarray]:
    shifts = range(0, max(alphabet_size - 1, 1).bit_length(), 8)
    return [(word_ids >> shift) & (_NUM_LABELS - 1) for shift in shifts]


class _SlotAllocator:
    """First-fit slot allocator. The first 256 slots are reserved so a base of 0 marks a leaf."""

    def __init__(self):
        self._origin, self._taken = _NUM_LABELS, 0

    @property
    def size(self) -> int:
        return self._origin + self._taken.bit_length() + _NUM_LABELS

    def bases_for(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Allocate slots for edges sorted by parent and label. Return each edge's parent base."""
        bounds = [*np.flatnonzero(np.diff(parents, prepend=-1)).tolist(), len(parents)]
        label_list = labels.tolist()
        bases = [
            self._place(label_list[start:stop]) for start, stop in pairwise(bounds)
        ]
        return np.repeat(bases, np.diff(bounds))

    def _place(self, labels: list[int]) -> int:
        """Allocate slots for one node's children and return its base.

        Occupancy from the origin onward is stored as a bitmask, so all offsets are tested at once.
        """
        conflict_mask = label_mask = 0
        for label in labels:
            conflict_mask |= self._taken >> (label - labels[0])
            label_mask |= 1 << (label - labels[0])
        first_free = (~conflict_mask & (conflict_mask + 1)).bit_length() - 1
        base = self._origin + first_free - labels[0]
        self._taken |= label_mask << first_free
        origin_shift = max(self._taken.bit_length() - _SLOT_SEARCH_LIMIT, 0)
        self._origin, self._taken = (
            self._origin + origin_shift,
            self._taken >> origin_shift,
        )
        return base
