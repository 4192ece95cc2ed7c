"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. While space remains, its
shortest piece is replaced by the two unpacked pieces that best fill the resulting gap (Friesen and
Langston, "Analysis of a Compound Bin Packing Algorithm", 1991).
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from courtlake.llm.batches import arrow_schema, map_batches, broadcast_model, to_batch
from courtlake.llm.corpus import select_texts, deduplicate_documents
from courtlake.llm.tokens import Encoder
from courtlake.runtime import checkpoint_with_metrics

SEQUENCE_LENGTH = 2048
# Pieces are hash-partitioned into pools of about this size, and each pool is packed independently.
PIECES_PER_POOL = 50_000

_SEQUENCE_IDS_PER_POOL = 2**32


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it if it exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Only a document's first piece can be shorter than `capacity`. A
    null or empty text yields only `end_id`. Input goes through `deduplicate_documents`; extra
    columns are ignored.
    """
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def split_batch(batch: pa.RecordBatch) -> tuple:
        ids, doc_lengths = encoder_bc.value.encode(batch["text"], end_id)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = segment_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        pieces = np.split(ids, np.cumsum(ends - starts)[:-1])
        return (
            batch["doc_id"].take(doc_indices),
            piece_indices,
            starts,
            ends - starts,
            list(map(bytes, pieces)),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(deduplicate_documents(docs)), split_batch, schema)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece from `split_into_pieces` a `sequence_id` and an `offset` in that sequence.

    Offsets are contiguous from 0. Ties in length are broken by `doc_id` and `piece`, so the result
    doesn't depend on partitioning. Only keys and lengths are shuffled to the packing tasks. Extra
    columns are preserved, but existing `sequence_id` and `offset` columns are replaced. Empty
    input returns no rows.
    """
    pieces, metrics = checkpoint_with_metrics(
        pieces.drop("sequence_id", "offset"), rows=F.count("*"), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(f"a piece of {metrics['longest']} tokens exceeds {capacity}")
    num_pools = max(ceil(metrics["rows"] / pieces_per_pool), 1)
    schema = "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    fields = arrow_schema(schema)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        doc_ids, piece_indices, lengths, pool_ids = (
            column.to_numpy() for column in pool.columns
        )
        sequences = list(best_two_fit(lengths, capacity))
        order = np.concatenate(sequences)
        counts = [len(sequence) for sequence in sequences]
        pool_offsets = lengths_to_offsets(lengths[order])[:-1]
        offsets = pool_offsets - np.repeat(
            pool_offsets[lengths_to_offsets(counts)[:-1]], counts
        )
        sequence_ids = pool_ids * _SEQUENCE_IDS_PER_POOL + segment_ids(counts)
        return pa.table(
            to_batch(
                [doc_ids[order], piece_indices[order], sequence_ids, offsets], fields
            )
        )

    pool_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_pools)).alias("pool")
    pieces_by_pool = pieces.select("doc_id", "piece", "length", pool_id).groupBy("pool")
    return pieces.join(
        pieces_by_pool.applyInArrow(pack_pool, schema), ["doc_id", "piece"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Yield the piece indices for each sequence. Lengths must be between 1 and `capacity`."""
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    indices_by_length = np.split(
        np.argsort(lengths, stable=True), np.cumsum(length_counts)[:-1]
    )
    queues = [iter(indices.tolist()) for indices in indices_by_length]
    while length_counts.any():
        yield [
            next(queues[length]) for length in _fill_sequence(length_counts, capacity)
        ]


def _fill_sequence(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Select one sequence's piece lengths, decrementing the unpacked `length_counts` in place."""
    selected = []
    while len(candidates := np.flatnonzero(length_counts[: free_space + 1])):
        selected.append(candidates[-1])
        length_counts[selected[-1]] -= 1
        free_space -= selected[-1]
    while free_space and sum(
        pair := _find_best_pair(length_counts, free_space + min(selected))
    ) > (shortest := min(selected)):
        selected.remove(shortest)
        selected.extend(pair)
        length_counts[shortest] += 1
        np.subtract.at(length_counts, pair, 1)
        free_space -= sum(pair) - shortest
    return selected


def _find_best_pair(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the lengths of the unpacked pair that best fills `free_space`, or [] if none fits.

    Ties go to the most balanced pair, which saves short pieces for small gaps.
    """
    lengths = np.flatnonzero(length_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    pair_sums = np.where(
        (longer > shorter) | (length_counts[shorter] > 1), shorter + longer, 0
    )
    if not pair_sums.any():
        return []
    return [longer[pair_sums.argmax()], shorter[pair_sums.argmax()]]
