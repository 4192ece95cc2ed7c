"""Wu and Manber's multi-pattern search (1994), over words instead of characters."""

import numpy as np

from courtlake.llm.arrays import hash_pairs, segment_ids, concat_ranges

BLOCK_SYMBOLS = 2
# The text is split into segments of this length, whose cursors all advance in one vectorized step.
SYMBOLS_PER_CURSOR = 128

_MAX_TABLE_BITS = 24


class WuManber:
    """Finds all occurrences of `patterns`, a symbol matrix with one distinct pattern per row.

    The block of symbols ending at a cursor is hashed into the shift table, which gives how far the
    cursor can advance before a pattern could end. At a shift of 0, the same hash selects the bucket
    of patterns with that suffix. Candidates with a matching prefix hash are compared in full.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_SYMBOLS, self.length)
        self._bits = min((16 * patterns.size).bit_length(), _MAX_TABLE_BITS)
        max_shift = min(self.length - self._block + 1, 255)
        self.shifts = np.full(2**self._bits, max_shift, np.uint8)
        symbols = patterns.reshape(-1)
        ends = self.length * np.arange(1, len(patterns) + 1)
        for shift in reversed(range(max_shift)):
            self.shifts[self._hash_block(symbols, ends - shift)] = shift
        keys = self._suffix_and_prefix(symbols, ends)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match in `text`, unordered."""
        ends = self.possible_ends(text)
        keys = self._suffix_and_prefix(text, ends)
        key_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - key_starts
        starts = ends[segment_ids(counts)] - self.length
        pattern_ids = self._by_key[concat_ranges(key_starts, counts)]
        for offset in range(self.length):
            is_match = text[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate end positions in `text` that the shift table can't skip."""
        cursors = np.arange(self.length, len(text) + 1, SYMBOLS_PER_CURSOR)
        stops = np.minimum(cursors + SYMBOLS_PER_CURSOR, len(text) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hash_block(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(candidates)

    def _hash_block(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash(symbols, ends, self._block, self._bits)

    def _suffix_and_prefix(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys from the suffix block's hash and a hash of all symbols before it.

        The entire prefix is hashed because templated patterns share their first and last symbols.
        """
        prefix_hashes = _hash(
            symbols, ends - self._block, self.length - self._block, 32
        )
        return self._hash_block(symbols, ends) << 32 | prefix_hashes


def _hash(symbols: np.ndarray, ends: np.ndarray, length: int, bits: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, length + 1):
        hashes = hash_pairs(hashes, symbols[ends - offset])
    return (hashes >> 64 - bits).view(np.int64)
