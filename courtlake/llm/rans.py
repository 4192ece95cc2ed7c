"""Static range asymmetric numeral systems (Duda, 2013) with interleaved states (Giesen, 2014).

A block's token ids are assigned to lanes round-robin. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words. A frame holds one block, in little-endian order:

    header       "rANS", lanes (u32), checkpoint interval (u32), table CRC (u32), id count (u64)
    checkpoints  each: word offset (u64), CRC-32 of its ids as u32 (u32), state per lane (u64)
    words        u32

Given the frequency table, decoding can start at any checkpoint of any frame.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from courtlake.llm.arrays import lengths_to_offsets

PRECISION_BITS = 21
MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 512

_MAGIC = b"rANS"
_HEADER = "<4sIIIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_LEAST_STATE = 2**31
_SLOTS = 2**PRECISION_BITS


class CorruptBlock(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """rANS frame codec using token frequencies normalized to `2 ** PRECISION_BITS` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype("<u8")
        self._starts = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self._checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with one slot per observed id, allocating the rest proportionally."""
        free_slots = _SLOTS - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"more than {_SLOTS} different ids")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        if counts.any():
            frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode `ids` as one frame. They are encoded in reverse so that they decode in order."""
        ids = ids.astype("<u4", copy=False)
        lanes = min(len(ids) // STEPS_PER_CHECKPOINT + 1, MAX_LANES)
        interval = lanes * STEPS_PER_CHECKPOINT
        checkpoints = np.zeros(-(-len(ids) // interval), _checkpoint_type(lanes))
        states = np.full(lanes, _LEAST_STATE, np.uint64)
        streams = [np.empty(0, "<u4")] * len(checkpoints)
        for index in reversed(range(len(checkpoints))):
            segment = ids[index * interval : (index + 1) * interval]
            streams[index] = self._push(segment, states)
            checkpoints[index] = 0, zlib.crc32(segment), states
        checkpoints["word"] = lengths_to_offsets([len(stream) for stream in streams])[
            :-1
        ]
        header = struct.pack(_HEADER, _MAGIC, lanes, interval, self._checksum, len(ids))
        return b"".join([header, checkpoints.tobytes(), *streams])

    def decode(
        self, frame: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the ids at positions `[start, stop)`, from the nearest preceding checkpoint."""
        try:
            magic, lanes, interval, table_checksum, n_ids = struct.unpack_from(
                _HEADER, frame
            )
            dtype = _checkpoint_type(lanes)
            checkpoints = np.frombuffer(
                frame, dtype, -(-n_ids // interval), _HEADER_BYTES
            )
            words = np.frombuffer(frame[_HEADER_BYTES + checkpoints.nbytes :], "<u4")
        except (struct.error, ArithmeticError, ValueError) as error:
            raise CorruptBlock(
                "the frame is cut off or has a damaged header"
            ) from error
        if (magic, table_checksum) != (_MAGIC, self._checksum):
            raise CorruptBlock("the frame wasn't written with this frequency table")
        stop = n_ids if stop is None else min(stop, n_ids)
        segments = [np.empty(0, "<u4")]
        for index in range(start // interval, -(-stop // interval)):
            word_offset, checksum, states = checkpoints[index]
            count = min(interval, n_ids - index * interval)
            segments.append(self._pop(count, states.copy(), words[word_offset:]))
            if zlib.crc32(segments[-1]) != checksum:
                raise CorruptBlock(
                    f"the ids after checkpoint {index} fail their checksum"
                )
        return np.concatenate(segments)[start % interval :][: max(stop - start, 0)]

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self.frequencies), dtype="<u4")
        return np.repeat(ids, self.frequencies.astype(np.int64))

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode `ids` into `states` in place and return the emitted words in decoding order."""
        if (
            ids.max() >= len(self.frequencies)
            or not (frequencies := self.frequencies[ids]).all()
        ):
            raise ValueError("an id is missing from the frequency table")
        starts = self._starts[ids]
        upper_bounds = frequencies << (63 - PRECISION_BITS)
        emitted = []
        for offset in reversed(range(0, len(ids), len(states))):
            step = slice(offset, offset + len(states))
            state = states[: len(ids) - offset]
            renorm_lanes = np.flatnonzero(state >= upper_bounds[step])
            emitted.append(state[renorm_lanes])
            state[renorm_lanes] = emitted[-1] >> 32
            quotient, remainder = np.divmod(state, frequencies[step])
            state[:] = (quotient << PRECISION_BITS) + remainder + starts[step]
        return np.concatenate(emitted[::-1]).astype("<u4")

    def _pop(self, count: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Decode `count` ids from `states`, reading from `words` to renormalize."""
        ids = np.empty(count, "<u4")
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slots = state & (_SLOTS - 1)
            ids[offset : offset + len(state)] = decoded = self._id_of_slot.take(
                slots.view(np.int64)
            )
            state >>= PRECISION_BITS
            state *= self.frequencies.take(decoded)
            state += slots - self._starts.take(decoded)
            renorm_lanes = np.flatnonzero(state < _LEAST_STATE)
            if len(renorm_lanes) > len(words):
                raise CorruptBlock("the frame's words end too early")
            state[renorm_lanes] = state[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            words = words[len(renorm_lanes) :]
        return ids


def _checkpoint_type(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])
