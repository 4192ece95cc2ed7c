"""Word shingling and exact Jaccard similarity between small groups of texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from courtlake.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rank_pairs,
    run_start_mask,
    sliding_reduce,
    segment_sums,
)
from courtlake.llm.words import Words


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the count per text."""
    words = Words(texts, lower=True)
    return _build_shingle_sets(words, words.hashes(), width, hash_pairs)


def find_similar_members(
    texts: pa.Array, n_members: int, width: int, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the first `n_members` texts (the members) with each remaining text.

    For each remaining text, yields the indices and Jaccard similarities of the members that are at
    least `threshold_pct` percent similar. Shingles are compared by their words, not by hashes.
    """
    words = Words(texts, lower=True)
    shingles, sizes = _build_shingle_sets(words, words.symbols(), width, rank_pairs)
    offsets = lengths_to_offsets(sizes)
    member_ids = segment_ids(sizes[:n_members])
    # Build an inverted index: one bitmap of members for each shingle found in any member.
    is_indexed = (
        np.bincount(shingles[: len(member_ids)], minlength=shingles.max(initial=0) + 1)
        > 0
    )
    shingle_to_row = np.cumsum(is_indexed) - 1
    bitmaps = np.zeros((is_indexed.sum(), n_members // 8 + 1), np.uint8)
    byte_indices = (
        shingle_to_row[shingles[: len(member_ids)]] * bitmaps.shape[1] + member_ids // 8
    )
    np.add.at(bitmaps.reshape(-1), byte_indices, (1 << member_ids % 8).astype(np.uint8))

    for text_index in range(n_members, len(texts)):
        text_shingles = shingles[offsets[text_index] : offsets[text_index + 1]]
        rows = bitmaps.take(shingle_to_row[text_shingles[is_indexed[text_shingles]]], 0)
        intersection = (
            np.unpackbits(rows, 1, n_members, "little")
            .sum(0, np.uint32)
            .astype(np.int64)
        )
        union = sizes[text_index] + sizes[:n_members] - intersection
        similar = np.flatnonzero(100 * intersection >= threshold_pct * union)
        yield similar, intersection[similar] / union[similar]


def prune_redundant_edges(
    matches: Iterator[tuple[np.ndarray, np.ndarray]], n_members: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Reduce each `find_similar_members` result to one edge per existing connected component."""
    component_ids = np.arange(n_members)
    for similar, similarities in matches:
        components, first_indices = np.unique(component_ids[similar], return_index=True)
        if len(components) > 1:
            component_ids[np.isin(component_ids, components)] = components[0]
        yield similar[first_indices], similarities[first_indices]


def _build_shingle_sets(
    words: Words, values: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles, and the count per text.

    A text with at least one word but fewer than `width` gets a single zero-padded shingle.
    """
    padded, starts = words.padded(values, width - 1)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = sliding_reduce(padded, width, combine)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, segment_ids(counts))
    return shingles[is_first], segment_sums(is_first, offsets)
