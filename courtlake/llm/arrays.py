"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from collections.abc import Callable

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty. Unsigned sums wrap on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal `keys`."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 output function."""
    values = values.astype(np.uint64, copy=False) + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    left = left.astype(np.uint64, copy=False)
    right = right.astype(np.uint64, copy=False)
    return splitmix64(left * _HASH_MULTIPLIER + right)


def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dense rank of each ordered pair of 31-bit integers. Ranks never collide."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two possibly overlapping halves."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
