"""A word-level FM-index with vectorized backward search.

The index stores the Burrows-Wheeler transform of a text in a bit-packed wavelet tree. Neither
the text nor its suffix array is kept (Ferragina and Manzini, "Indexing Compressed Text", 2005).
"""

from typing import NamedTuple

import numpy as np

from courtlake.llm.arrays import rank_pairs, sliding_reduce

_BITS_BELOW = np.array([2**bit - 1 for bit in range(64)], np.uint64)


class Matches(NamedTuple):
    """The match length, first matching index row and occurrence count for each search.

    Matches of equal length are the same string if and only if they have the same first row.
    """

    lengths: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


class WaveletTree:
    """A pointerless wavelet tree over a sequence of symbols, with one bit vector per level.

    Each level stably sorts by one more bit, so the leaves are ordered by symbol
    (the layout from Claude and Navarro, "The Wavelet Matrix", 2012).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(max(int(symbols.max(initial=0)).bit_length(), 1)):
            is_one = (symbols >> level & 1).astype(bool)
            packed = np.packbits(is_one, bitorder="little")
            bits = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
            ranks = np.cumulative_sum(
                np.bitwise_count(bits), dtype=np.int32, include_initial=True
            )
            self._levels.append((bits, ranks, len(symbols) - ranks[-1]))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    @property
    def nbytes(self) -> int:
        """The size in bytes of the bit vectors and their rank directories."""
        return sum(bits.nbytes + ranks.nbytes for bits, ranks, _ in self._levels)

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols and equal ones before each position."""
        for level, (bits, ranks, n_zeros) in enumerate(self._levels):
            word = positions >> 6
            n_ones = ranks[word] + np.bitwise_count(
                bits[word] & _BITS_BELOW[positions & 63]
            )
            positions = np.where(
                symbols >> level & 1, n_zeros + n_ones, positions - n_ones
            )
        return np.where(symbols >> len(self._levels), 0, positions)


class FMIndex:
    """Index for patterns of up to `depth` positive symbols in a `text` of 0-terminated segments."""

    def __init__(self, text: np.ndarray, depth: int):
        suffix_array = np.argsort(
            sliding_reduce(np.pad(text, (0, depth - 1)), depth, rank_pairs)
        )
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])

    def matching_statistics(
        self,
        query: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        known_counts: np.ndarray,
    ) -> Matches:
        """Find the longest substring of `query` ending at each of `ends` that occurs in the text.

        Each search matches at most `max_lengths` symbols. It stops before the occurrence count
        drops to `known_counts` or below, so a query that is itself indexed can skip self-matches.
        """
        lengths = np.zeros(len(ends), np.int64)
        bounds = np.tile([[0], [self.size]], len(ends))
        active = np.flatnonzero(max_lengths > 0)
        length = 0
        while len(active):
            length += 1
            new_bounds = self.transform.descend(
                query[ends[active] - length], bounds.take(active, 1)
            )
            has_match = new_bounds[1] - new_bounds[0] > known_counts[active]
            active = active[has_match]
            bounds[:, active], lengths[active] = new_bounds[:, has_match], length
            active = active[max_lengths[active] > length]
        return Matches(lengths, bounds[0], bounds[1] - bounds[0])
