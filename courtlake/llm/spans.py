"""Word spans within a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtlake.llm.arrays import run_start_mask
from courtlake.llm.batches import to_list_array

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class Spans(NamedTuple):
    """Sorted, disjoint, non-adjacent half-open spans. `rows` holds each span's batch row index."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(cls, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Sort spans and merge overlapping or adjacent ones within each row."""
        order = np.lexsort((starts, rows))
        rows = rows[order]
        starts = starts[order]
        ends = ends[order]
        row_offsets = np.cumsum(run_start_mask(rows)) * (int(ends.max(initial=0)) + 1)
        max_ends = np.maximum.accumulate(ends + row_offsets)
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (starts + row_offsets)[1:] > max_ends[:-1]
        return cls(
            rows[is_start],
            starts[is_start],
            (max_ends - row_offsets)[np.roll(is_start, -1)],
        )

    @classmethod
    def of_column(cls, column: pa.Array) -> "Spans":
        """Read and merge each row's spans from a `SPANS_TYPE` column."""
        starts, ends = (field.to_numpy() for field in column.flatten().flatten())
        return cls.merged(pc.list_parent_indices(column).to_numpy(), starts, ends)

    def as_column(self, rows: int) -> pa.Array:
        """Convert the spans to a `SPANS_TYPE` column of length `rows`."""
        spans = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        return to_list_array(spans, np.bincount(self.rows, minlength=rows))

    def totals(self, rows: int) -> np.ndarray:
        """Return the number of words covered by each row's spans."""
        return np.bincount(self.rows, self.ends - self.starts, rows).astype(np.int64)
