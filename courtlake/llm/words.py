"""Vectorized word splitting and hashing for UTF-8 texts, without a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtlake.llm.arrays import (
    hash_pairs,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of the bytes allowed in a word. Both include every non-ASCII character.
NON_BLANK = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Splits `texts` into words (maximal runs of `alphabet` bytes), indexed across the batch.

    Text `i` has the words from `offsets[i]` up to `offsets[i + 1]`. `lower` lowercases ASCII only.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_BLANK, lower: bool = False
    ):
        # The padding lets a word's last bytes be read as one 64-bit integer.
        data = b" ".join([b"", *texts.to_pylist(), b" " * 8])
        self.data = data.lower() if lower else data
        self.text_starts = (
            lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        )
        in_word = np.frombuffer(self.data.translate(alphabet), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every `width`-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all words by default) as a binary array."""
        indices = np.arange(len(self)) if indices is None else indices
        edges = np.append(self._edges, len(self.data))
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(),
            len(edges) - 1,
            [None, pa.py_buffer(edges), pa.py_buffer(self.data)],
        )
        return words_and_separators.take(2 * indices)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self.strings(concat_ranges(starts, lengths))
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as ids starting at 1, valid only within this batch."""
        return self.strings().dictionary_encode().indices.to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return hash_pairs(
                splitmix64(
                    blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
                ),
                remaining,
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[indices] + offsets, lengths[indices] - offsets
        )
        hashes[long_words] += segment_sums(
            tail_hashes, lengths_to_offsets(n_tail_blocks)
        )
        return hashes

    def padded(
        self, values: np.ndarray, pad_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word `values` with `pad_width` zeros after each text, and each text's offset."""
        starts = lengths_to_offsets(self.counts + pad_width)
        padded_values = np.zeros(starts[-1], values.dtype)
        padded_values[concat_ranges(starts[:-1], self.counts)] = values
        return padded_values, starts[:-1]
