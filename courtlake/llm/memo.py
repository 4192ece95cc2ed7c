"""A bounded cache of token ids for short text chunks, with batched lookups."""

import numpy as np
import pyarrow as pa

from courtlake.llm.arrays import hash_pairs, splitmix64, concat_ranges

MAX_CHUNK_BYTES = 32

_IDS_PER_ENTRY = 12
_SLOTS_PER_ENTRY = 4
_PROBES = 3
_MASKS = (255 * np.tri(MAX_CHUNK_BYTES + 1, MAX_CHUNK_BYTES, -1, np.uint8)).view("<u8")
_FACTORS = splitmix64(np.arange(_MASKS.shape[1])) | 1


class ChunkCache:
    """Linear-probing hash table. Keys are compared in full, so collisions cause no false hits."""

    def __init__(self, capacity: int):
        # Entry 0 is a sentinel with no ids that marks an empty slot or a cache miss.
        self._count = 1
        self._slots = np.zeros(_SLOTS_PER_ENTRY * capacity + _PROBES, np.int32)
        self._keys = np.zeros((capacity, _MASKS.shape[1]), "<u8")
        self._lengths = np.zeros(capacity, np.uint8)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._ids = np.zeros(_IDS_PER_ENTRY * capacity, "<u4")

    def get(self, chunks: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of cached `chunks` and each chunk's id count (0 on a miss)."""
        keys, lengths, slots = self._read(chunks)
        entries = np.zeros(len(chunks), np.int64)
        pending = np.arange(len(chunks))
        for probe in range(_PROBES):
            candidates = self._slots.take(slots[pending] + probe)
            is_hit = (self._keys.take(candidates, 0) == keys.take(pending, 0)).all(
                axis=1
            )
            is_hit &= self._lengths.take(candidates) == lengths[pending]
            entries[pending[is_hit]] = candidates[is_hit]
            pending = pending[~is_hit & (candidates > 0)]
        starts = self._offsets[entries].astype(np.int64)
        id_counts = self._offsets[entries + 1] - starts
        return self._ids[concat_ranges(starts, id_counts)], id_counts

    def add(
        self, chunks: pa.LargeBinaryArray, ids: np.ndarray, id_counts: np.ndarray
    ) -> None:
        """Insert new, distinct `chunks`, skipping any that are too long or don't fit."""
        keys, lengths, slots = self._read(chunks)
        cacheable = np.flatnonzero(lengths <= MAX_CHUNK_BYTES)
        if self._room_for(id_counts[cacheable]) < len(cacheable):
            # Evict the newest 10% of entries, since frequent words tend to be cached early.
            self._count -= self._count // 10
            self._slots[self._slots >= self._count] = 0
        admitted = cacheable[: self._room_for(id_counts[cacheable])]
        entries = self._count + np.arange(len(admitted))
        start = self._offsets[self._count]
        self._count += len(admitted)
        self._keys[entries], self._lengths[entries] = keys[admitted], lengths[admitted]
        self._offsets[entries + 1] = start + np.cumsum(id_counts[admitted])
        indices = concat_ranges(
            np.cumsum(id_counts)[admitted] - id_counts[admitted], id_counts[admitted]
        )
        self._ids[start : start + len(indices)] = ids[indices]
        slots = slots[admitted]
        for _ in range(_PROBES):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            has_collision = self._slots[slots] != entries
            slots = slots[has_collision] + 1
            entries = entries[has_collision]

    def _room_for(self, id_counts: np.ndarray) -> int:
        free_ids = len(self._ids) - self._offsets[self._count]
        return min(
            len(self._keys) - self._count,
            np.count_nonzero(np.cumsum(id_counts) <= free_ids),
        )

    def _read(
        self, chunks: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's key (its prefix as a row of integers), length and initial slot."""
        _, offsets, data = chunks.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(chunks) + 1, 8 * chunks.offset)
        padded = data.to_pybytes() + bytes(MAX_CHUNK_BYTES)
        windows = np.ndarray(len(data) + 1, f"V{MAX_CHUNK_BYTES}", padded, strides=(1,))
        lengths = np.diff(offsets)
        keys = _MASKS.take(np.minimum(lengths, MAX_CHUNK_BYTES), 0)
        keys &= windows[offsets[:-1]].view("<u8").reshape(keys.shape)
        slots = hash_pairs(keys @ _FACTORS, lengths) % (len(self._slots) - _PROBES)
        return keys, lengths, slots.astype(np.int64)
