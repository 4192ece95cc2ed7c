import zlib
from itertools import groupby
from math import ceil

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtlake.llm import queries
from courtlake.llm.corpus import read_table
from courtlake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    documents,
    random_text,
    unpack_ids,
)


def packed_lengths(lengths, capacity):
    return [
        [lengths[n] for n in indices]
        for indices in best_two_fit(np.array(lengths), capacity)
    ]


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence ID, asserting each sequence is contiguous and within capacity."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = {
        key: list(group)
        for key, group in groupby(sorted_pieces, lambda p: p.sequence_id)
    }
    for sequence in sequences.values():
        ends = np.cumsum([piece.length for piece in sequence])
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return sequences


def test_swapping_shortest_piece_for_pair_uses_fewer_sequences_than_greedy():
    assert packed_lengths([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


def test_swap_requires_two_distinct_pieces_and_tighter_fit():
    assert packed_lengths([4, 4, 3], 10) == [[4, 4], [3]]
    assert packed_lengths([9, 5, 4], 10) == [[9], [5, 4]]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_piece_is_packed_once(lengths):
    sequences = list(best_two_fit(np.array(lengths, np.int64), 30))
    assert sorted(n for indices in sequences for n in indices) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[n] for n in indices) <= 30 for indices in sequences)


def test_documents_round_trip_through_packed_sequences(spark, encoder, tokenize):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(random_text(n, n) for n in range(60)),
    ]
    docs = documents(spark, texts).withColumns({"length": F.lit("x"), "ids": F.lit(1)})
    packed = pack(
        split_into_pieces(docs, encoder, 7, capacity=64),
        capacity=64,
        pieces_per_pool=100,
    )
    pieces = packed.collect()
    sequences = collect_by_id(assemble_sequences(packed), "sequence_id")
    assert validate_and_group_sequences(pieces, 64).keys() == sequences.keys()
    for doc_id, text in enumerate(texts):
        doc_pieces = sorted(
            (piece for piece in pieces if piece.doc_id == doc_id), key=lambda p: p.piece
        )
        ids = []
        for piece_index, piece in enumerate(doc_pieces):
            assert (piece.piece, piece.start) == (piece_index, len(ids))
            assert piece.length == 64 or piece_index == 0
            ids += unpack_ids(sequences[piece.sequence_id].ids)[piece.offset :][
                : piece.length
            ]
        assert ids == [*tokenize(text), 7]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, encoder):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "a")], SCHEMA)
    packed = pack(split_into_pieces(docs, encoder, 0)).select(
        "doc_id", "length", "offset"
    )
    assert sorted(packed.collect()) == [(1, 2, 0), (2, 2, 2)]
    assert pack(split_into_pieces(documents(spark, []), encoder, 0)).collect() == []
    with pytest.raises(ValueError, match="exceeds"):
        pack(split_into_pieces(docs, encoder, 0), capacity=1)


def test_packs_corpus_with_near_minimal_padding(spark, data_dir, tokenize):
    corpus_dir = str(data_dir / "sf0.01")
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    min_sequences = ceil(sum(piece.length for piece in pieces) / 2048)
    assert len(validate_and_group_sequences(pieces, 2048)) <= 1.01 * min_sequences
    docs = collect_by_id(read_table(spark, corpus_dir, "documents"))
    for piece in pieces:
        ids = [*tokenize(docs[piece.doc_id].text), 0][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
