"""A word-level suffix array over one shard of texts, with vectorized longest-match search."""

from typing import NamedTuple

import numpy as np

from flightlens.llm.word_arrays import END_SYMBOL


class SuffixMatches(NamedTuple):
    """The match length in words and the matching suffix array range for each query suffix."""

    lengths: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


class ShardIndex:
    """Suffix array of a shard. ``order`` holds the suffix start positions in sorted order.

    Each ``END_SYMBOL`` is treated as a unique symbol, so matches never cross text boundaries.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        keys = np.where(symbols == END_SYMBOL, size + np.arange(size), symbols)
        self.order = np.argsort(keys)
        self._first_words = keys = keys[self.order]
        self._rank = np.empty(size, np.int64)
        # Prefix doubling: each pass re-sorts only the suffixes that are still tied.
        tied, width = np.arange(size), 1
        while len(tied):
            is_group_start = np.diff(keys, prepend=-1) != 0
            self._rank[self.order[tied]] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            positions = self.order[tied]
            keys = self._rank[positions] * size + self._rank[positions + width]
            key_order = np.argsort(keys)
            self.order[tied], keys, width = (
                positions[key_order],
                keys[key_order],
                2 * width,
            )

    def word_ranges(self, words: np.ndarray) -> np.ndarray:
        """Return the range of suffixes starting with each word, as two rows: starts and stops."""
        return np.stack(
            [
                np.searchsorted(self._first_words, words, side)
                for side in ("left", "right")
            ]
        )

    def joined(
        self, head_ranges: np.ndarray, head_lengths: np.ndarray, tail_ranges: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range of each head concatenated with its tail.

        Suffixes that start with a head are sorted by the rank of what follows it, so one binary
        search finds those that continue with the tail, regardless of the length of either part.
        """
        low, high, offsets = (
            np.tile(values, 2) for values in (*head_ranges, head_lengths)
        )
        target_ranks = tail_ranges.ravel()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = (
                self._rank[self.order[middle] + offsets[active]] < target_ranks[active]
            )
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low.reshape(2, -1)


class SuffixSearch:
    """Longest-match search over the suffixes of a query.

    The query must be encoded with the shard's vocabulary and end in ``END_SYMBOL``. Matches are
    built from spans of 1, 2, 4, ... words, so a long verbatim copy takes a logarithmic number of
    searches per suffix and is never compared word by word.
    """

    def __init__(self, index: ShardIndex, query: np.ndarray):
        self._index, self._size = index, len(query)
        self._stretches: dict[int, np.ndarray] = {}
        ranges, width = index.word_ranges(query), 1
        while _has_match(ranges).any():
            self._stretches[width] = half_ranges = ranges
            starts = np.flatnonzero(
                _has_match(half_ranges[:, :-width]) & _has_match(half_ranges[:, width:])
            )
            ranges = np.zeros_like(half_ranges)
            ranges[:, starts] = index.joined(
                half_ranges[:, starts],
                np.full(len(starts), width),
                half_ranges[:, starts + width],
            )
            width *= 2

    def longest(
        self, starts: np.ndarray | None = None, max_lengths: np.ndarray | None = None
    ) -> SuffixMatches:
        """Return the longest match per suffix in ``starts`` (default: all), up to ``max_lengths``."""
        starts = np.arange(self._size) if starts is None else starts
        max_lengths = self._size if max_lengths is None else max_lengths
        lengths = np.zeros(len(starts), np.int64)
        ranges = np.stack([lengths, lengths + len(self._index.order)])
        for width, span_ranges in reversed(self._stretches.items()):
            tail_ranges = span_ranges[:, starts + lengths]
            candidates = np.flatnonzero(
                _has_match(tail_ranges) & (lengths + width <= max_lengths)
            )
            new_ranges = self._index.joined(
                ranges[:, candidates], lengths[candidates], tail_ranges[:, candidates]
            )
            extended = candidates[_has_match(new_ranges)]
            ranges[:, extended] = new_ranges[:, _has_match(new_ranges)]
            lengths[extended] += width
        return SuffixMatches(lengths, *ranges)


def _has_match(ranges: np.ndarray) -> np.ndarray:
    return ranges[0] < ranges[1]
