"""Pigeonhole signatures for set similarity joins (Deng, Li, Wen and Feng, PVLDB 9(4), 2015).

Elements are hashed into segments, with a fixed segment count per band of set sizes. A set differs
from any similar set of equal or greater size in at most `d` elements. Each segment is assigned a
level: level 1 probes the index for the segment's subset, and level 2 also probes for all subsets
that differ by one element. If the levels sum to `d + 1`, some segment differs in fewer elements
than its level, so at least one probe matches. Any such allocation is exact, so the one with the
fewest candidates is chosen for each set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from courtlake.llm.arrays import (
    hash_pairs,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

# Extra segments beyond what a band's largest set needs, so frequent signatures can be skipped.
SPARE_SEGMENTS = 12
# A one-deletion neighbourhood costs one index entry per element, so only the leading segments get
# one: this many, plus one for every `SEGMENTS_PER_NEIGHBOURHOOD` segments.
MIN_NEIGHBOURHOODS = 4
SEGMENTS_PER_NEIGHBOURHOOD = 16


class IndexEntries(NamedTuple):
    """Signature index entries. `slot` packs the segment id and two flags to reduce shuffle size."""

    signature: np.ndarray
    slot: np.ndarray
    owner: np.ndarray


# Slot flags: REDUCED marks a one-deletion subset, BORROWED an entry in a band below the set's own.
REDUCED, BORROWED = 1, 2
_FLAG_BITS = 2


@dataclass(frozen=True)
class Partitioning:
    """Size bands and segments for a Jaccard similarity threshold of `percent`."""

    percent: int

    def __post_init__(self):
        if not 1 <= self.percent <= 100:
            raise ValueError(f"percent must lie between 1 and 100, not {self.percent}")

    def entries(self, hashes: np.ndarray, sizes: np.ndarray) -> Iterator[IndexEntries]:
        """Index each set of sorted `hashes` in its own band and lower bands that may hold matches."""
        own_band = _size_band(sizes)
        min_band = _size_band(-(-sizes * self.percent // 100))
        for band_offset in range((own_band - min_band).max(initial=0) + 1):
            set_ids = np.flatnonzero((sizes > 0) & (own_band - band_offset >= min_band))
            elements = hashes[
                concat_ranges(lengths_to_offsets(sizes)[set_ids], sizes[set_ids])
            ]
            for signature, slot, owner in self._in_band(
                elements, sizes[set_ids], own_band[set_ids] - band_offset
            ):
                yield IndexEntries(
                    signature.view(np.int64),
                    slot | BORROWED * (band_offset > 0),
                    set_ids[owner],
                )

    def allocate(
        self,
        owner: np.ndarray,
        size: np.ndarray,
        slot: np.ndarray,
        full_counts: np.ndarray,
        reduced_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the entries to probe against full subsets and against reduced subsets.

        Entries must be sorted by `owner` and `slot`. `full_counts` and `reduced_counts` give the
        number of subsets of each kind with the entry's signature. Unmatched entries may be omitted.
        """
        segment = slot >> _FLAG_BITS
        is_own_band = slot & BORROWED == 0
        is_full = is_own_band & (slot & REDUCED == 0)
        is_reduced = is_own_band & (slot & REDUCED > 0)
        is_group_start = run_start_mask(owner, segment)
        starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        offsets = np.append(starts, len(slot))
        exact_hits = segment_sums(is_full * (full_counts - 1), offsets)
        hits_within_one = exact_hits + segment_sums(
            is_full * reduced_counts + is_reduced * full_counts, offsets
        )

        segment_counts = self._segments(_size_band(size[starts]))
        level_two_groups = np.flatnonzero(
            segment[starts] < _count_neighbourhoods(segment_counts)
        )
        slack = (
            segment_counts
            + _count_neighbourhoods(segment_counts)
            - self._difference(size[starts])
            - 1
        )
        # Start at the maximum levels and drop the most expensive steps, level 2 before level 1.
        steps = np.concatenate([level_two_groups, np.arange(len(starts))])
        costs = np.concatenate([hits_within_one[level_two_groups], exact_hits])
        steps = steps[np.lexsort((-costs, owner[starts[steps]]))]
        rank = concat_ranges(0, np.unique_counts(owner[starts[steps]]).counts)
        level = np.bincount(steps[rank >= slack[steps]], minlength=len(starts))[
            group_ids
        ]

        probe_exact = is_full & (level > 0) & (full_counts > 1)
        probe_smaller = is_reduced & (level > 1) & (full_counts > 0)
        return probe_exact | probe_smaller, is_full & (level > 1) & (reduced_counts > 0)

    def _difference(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // self.percent

    def _segments(self, bands: np.ndarray) -> np.ndarray:
        return self._difference(1 << bands) + 1 + SPARE_SEGMENTS

    def _in_band(
        self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> list[IndexEntries]:
        """Build the full and one-deletion index entries for each set in its given band.

        Signatures are sums of element hashes, so deleting an element takes a single subtraction.
        """
        segment_counts = self._segments(bands)
        owner = segment_ids(sizes)
        segment = (hashes >> 32).view(np.int64) * segment_counts[owner] >> 32
        subset_ids = lengths_to_offsets(segment_counts)[owner] + segment
        segment_indices = concat_ranges(0, segment_counts)
        mixed_hashes = splitmix64(hashes)
        full_signatures = segment_sums(
            mixed_hashes,
            lengths_to_offsets(np.bincount(subset_ids, minlength=len(segment_indices))),
        )
        full_signatures += hash_pairs(np.repeat(bands, segment_counts), segment_indices)
        deleted = np.flatnonzero(segment < _count_neighbourhoods(segment_counts)[owner])
        reduced_signatures = (
            full_signatures[subset_ids[deleted]] - mixed_hashes[deleted]
        )
        return [
            IndexEntries(
                full_signatures,
                segment_indices << _FLAG_BITS,
                segment_ids(segment_counts),
            ),
            IndexEntries(
                reduced_signatures,
                segment[deleted] << _FLAG_BITS | REDUCED,
                owner[deleted],
            ),
        ]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band `b` for each size, where `2 ** (b - 1) < size <= 2 ** b`."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def _count_neighbourhoods(segment_counts: np.ndarray) -> np.ndarray:
    return np.minimum(
        MIN_NEIGHBOURHOODS + segment_counts // SEGMENTS_PER_NEIGHBOURHOOD,
        segment_counts,
    )
