"""An FM-index over an integer sequence, with vectorized search for batches of phrases.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.bits import BitVector

SUFFIX_SAMPLE_INTERVAL = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be smaller than all others.

    Uses prefix doubling: each iteration doubles the prefix length and sorts only the suffixes that are still tied.
    """
    order = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    tied, prefix_len = order.copy(), 1
    while tied.size:
        starts = order[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_len, mode="clip")
        sort_indices = keys.argsort()
        order[tied] = starts = starts[sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1, append=-1) != 0
        ranks[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        prefix_len = 2 * prefix_len
    return order


class WaveletTree:
    """A wavelet tree stored as one rank-indexed bit vector per symbol bit, with each level's nodes concatenated.

    Levels partition by the least significant bit first, so the leaves are in symbol order. Traversing from a position
    to its leaf gives the symbol's rank at that position plus the number of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._size, self._levels = len(symbols), []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector.of(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            goes_right = level[positions] if symbols is None else symbols >> bit & 1
            ones = level.rank(positions)
            positions = np.where(
                goes_right, self._size - level.n_ones + ones, positions - ones
            )
        return positions


class FMIndex:
    """An index of positive symbols: their Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_interval == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range matching each phrase ``symbols[end - length : end]``."""
        ranges = np.repeat([[0], [self._size]], len(ends), axis=1)
        pending, match_len = np.arange(len(ends)), 0
        while pending.size:
            match_len += 1
            narrowed = self._preceding.sorted_rank(
                ranges[:, pending], symbols[ends[pending] - match_len]
            )
            ranges[:, pending] = narrowed
            pending = pending[
                (narrowed[0] < narrowed[1]) & (lengths[pending] > match_len)
            ]
        return ranges

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Map suffix array indices to sequence positions by stepping back to the nearest sampled position."""
        positions = np.empty_like(suffixes)
        pending = np.arange(len(suffixes))
        steps = 0
        while pending.size:
            is_sampled = self._sampled[suffixes]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(suffixes[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffixes = self._preceding.sorted_rank(suffixes[~is_sampled])
            steps = steps + 1
        return positions
