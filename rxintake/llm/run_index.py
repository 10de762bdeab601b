"""A run-length compressed Burrows-Wheeler transform (BWT), sampled at run boundaries.

Implements the r-index of Gagie, Navarro and Prezza (2018), with streaming matching statistics
following Boucher et al. (2021). The index size depends on the number of runs. Duplicate strings
lengthen existing runs without adding new ones.
"""

from __future__ import annotations

import numpy as np

from rxintake.llm.arrays import change_mask, find_true_runs

# Symbol 0 is padding past the end of the text. Seven 9-bit symbols fit in one int64.
_SEPARATOR, _FIRST_BYTE = 1, 2
_BITS_PER_SYMBOL = 9
_SYMBOLS_PER_KEY = 7


class RunIndex:
    """An r-index over a collection of strings, with per-string occurrence counts in ``copies``.

    ``symbols`` and ``lengths`` hold one entry per run. ``first`` and ``last`` hold the suffix array
    values at each run's first and last row. The rest of the suffix array is discarded.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        text = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        self._starts = offsets + np.arange(len(offsets))
        sizes = np.diff(self._starts)
        self._end_at = np.repeat(self._starts[1:] - 1, sizes)
        self._copies_at = np.repeat(copies, sizes)
        self._ahead = _pack_symbols(text)

        suffixes = _build_suffix_array(self._ahead)
        bwt = text[suffixes - 1]
        run_starts = np.flatnonzero(change_mask(bwt))
        self.symbols = bwt[run_starts]
        self.lengths = np.add.reduceat(self._copies_at[suffixes], run_starts)
        self.first = suffixes[run_starts]
        self.last = suffixes[np.roll(run_starts, -1) - 1]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position.

        A suffix's longest match is in an adjacent suffix array row. When scanning backwards, the
        match grows by one while both rows are in the same run. At a run boundary it jumps to the
        sampled end of the nearest run with the same symbol. Only these jumps compare text.
        """
        runs = np.argsort(self.symbols, kind="stable")
        runs = runs[self.symbols[runs] != _SEPARATOR]
        heads = self.first[runs] - 1
        tails = self.last[runs] - 1
        prev_lcp = np.zeros(len(runs), np.int64)
        prev_lcp[1:] = self._common_length(heads[1:], tails[:-1])
        # The first copy of a duplicated string is followed by the second, so it never ends a run.
        is_unique = self._copies_at[tails] == 1
        ends_above = self._match_ends(heads, prev_lcp)
        ends_below = self._match_ends(
            tails[is_unique], np.roll(prev_lcp, -1)[is_unique]
        )
        return np.maximum(ends_above, ends_below) - np.arange(len(ends_above))

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return string indices, starts and ends of spans covering all ``min_length`` matches."""
        starts, stops = find_true_runs(self.matching_statistics() >= min_length)
        string_indices = np.searchsorted(self._starts, starts, side="right") - 1
        string_starts = self._starts[string_indices]
        return (
            string_indices,
            starts - string_starts,
            stops - string_starts + min_length - 1,
        )

    def _match_ends(
        self, sampled_positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Backward-fill match end offsets from the sampled positions to those in between."""
        ends = self._end_at.copy()
        ends[sampled_positions] = sampled_positions + lengths
        return np.minimum.accumulate(ends[::-1])[::-1]

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_length = np.minimum(self._end_at[left] - left, self._end_at[right] - right)
        length = np.zeros(len(left), np.int64)
        diff = self._ahead[left] ^ self._ahead[right]
        active = np.flatnonzero(diff == 0)
        while len(
            active := active[length[active] + _SYMBOLS_PER_KEY < max_length[active]]
        ):
            length[active] = offset = length[active] + _SYMBOLS_PER_KEY
            diff[active] = (
                self._ahead[left[active] + offset] ^ self._ahead[right[active] + offset]
            )
            active = active[diff[active] == 0]
        for n_unequal in range(_SYMBOLS_PER_KEY):
            length += diff < 1 << _BITS_PER_SYMBOL * n_unequal
        return np.minimum(length, max_length)


def _pack_symbols(text: np.ndarray) -> np.ndarray:
    """Pack the symbols starting at each position into an order-preserving integer key."""
    padded = np.append(text, np.zeros(_SYMBOLS_PER_KEY, np.int64))
    packed = np.zeros(len(text), np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        packed <<= _BITS_PER_SYMBOL
        packed |= padded[shift : shift + len(text)]
    return packed


def _build_suffix_array(packed: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(packed)
    prefix_length = _SYMBOLS_PER_KEY
    order = suffixes = np.argsort(packed)
    rows = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    is_group_start = change_mask(packed[order])
    while True:
        rank[suffixes] = 1 + np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied):
            return order
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_length, size)]
        key_order = np.argsort(keys)
        order[rows] = suffixes = suffixes[key_order]
        is_group_start = change_mask(keys[key_order])
        prefix_length = 2 * prefix_length
