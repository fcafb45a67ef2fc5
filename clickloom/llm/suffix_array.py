"""Suffix arrays and longest common prefix (LCP) arrays for a batch of sequences.

The sequences are concatenated. Each ends in a unique sentinel and no two share a symbol, so matches
never cross sequence boundaries.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with its LCP array. ``order`` holds the start positions of the sorted suffixes.

    ``common[r]`` is the LCP length of the suffixes at ranks ``r - 1`` and ``r``.
    It is 0 before the first and after the last rank.
    """

    symbols: np.ndarray
    order: np.ndarray
    common: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> Self:
        order = _sort_suffixes(symbols)
        return cls(symbols, order, _build_lcp_array(symbols, order))

    def maximal_repeats(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one position and the length of each maximal repeat of at least ``min_length``.

        A repeat is maximal if it can't be extended at all of its occurrences. Each LCP interval is
        a right-maximal repeat, and is also left-maximal if its suffixes aren't all preceded by the
        same symbol.
        """
        first_rank, last_rank, length = self._intervals(min_length).T
        prev_symbols = self.symbols[self.order - 1]
        n_changes = np.cumsum(prev_symbols != np.roll(prev_symbols, 1))
        is_maximal = n_changes[last_rank] > n_changes[first_rank]
        return self.order[first_rank[is_maximal]], length[is_maximal]

    def covered(self, min_length: int) -> np.ndarray:
        """Return a mask of the positions covered by a maximal repeat of at least ``min_length``.

        LCP intervals nest, and a run of n equal symbols has n^2/2 occurrences of maximal repeats.
        Using only the span of each suffix's innermost interval gives the same union.
        """
        max_lcp = np.empty(len(self.order), np.int64)
        max_lcp[self.order] = np.maximum(self.common[:-1], self.common[1:])
        positions = np.arange(len(max_lcp))
        stops = np.where(max_lcp >= min_length, positions + max_lcp, 0)
        return np.maximum.accumulate(stops) > positions

    def _intervals(self, min_length: int) -> np.ndarray:
        """Return (first rank, last rank, LCP length) for intervals with LCP >= ``min_length``."""
        lcp = np.where(self.common >= min_length, self.common, 0)
        boundaries = np.flatnonzero(np.diff(lcp))
        intervals, stack = [], [(0, 0)]
        for rank, next_length in zip(boundaries.tolist(), lcp[boundaries + 1].tolist()):
            first_rank = rank
            while stack[-1][1] > next_length:
                first_rank, length = stack.pop()
                intervals.append((first_rank, rank, length))
            if stack[-1][1] < next_length:
                stack.append((first_rank, next_length))
        return np.array(intervals, np.int64).reshape(-1, 3)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each round sorts only the suffixes that are still tied."""
    n = len(symbols)
    order, rank = np.arange(n), np.empty(n, np.int64)
    tied = np.arange(n)
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        suffixes = order[tied[sort_indices]]
        keys = keys[sort_indices]
        order[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compute the LCP lengths of adjacent sorted suffixes in linear space.

    If adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the pair
    one position earlier. Only the other pairs are compared, for O(n log n) comparisons in total.
    """
    first_symbols = symbols[order]
    prev_symbols = symbols[order - 1]
    irreducible = np.flatnonzero(
        (first_symbols[1:] == first_symbols[:-1])
        & (prev_symbols[1:] != prev_symbols[:-1])
    )
    right, left = order[irreducible + 1], order[irreducible]
    stops = np.arange(len(symbols))
    prefix_length = 1
    while len(right):
        width = max(1, min(prefix_length, _MAX_COMPARISONS_PER_BATCH // len(right)))
        offsets = np.arange(prefix_length, prefix_length + width)[:, None]
        is_match = np.equal(
            *(symbols.take(starts + offsets, mode="clip") for starts in (right, left))
        )
        n_matched = np.logical_and.accumulate(is_match).sum(axis=0)
        stops[right] = right + prefix_length + n_matched
        right, left = right[n_matched == width], left[n_matched == width]
        prefix_length += width
    lcp_by_position = np.maximum.accumulate(stops) - np.arange(len(symbols))
    return np.append(lcp_by_position[order], 0)
