import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from courtlake.llm import queries
from courtlake.llm.corpus import read_table
from courtlake.llm.rans import CorruptBlock, FrequencyTable
from courtlake.llm.token_store import read_token_store, write_token_store
from courtlake.runtime import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    documents,
    random_text,
    unpack_ids,
)


@pytest.fixture(scope="module")
def block():
    ids = np.random.default_rng(0).zipf(1.2, 1_200_001) % 70_000
    table = FrequencyTable.from_counts(np.bincount(ids))
    return ids, table, table.encode(ids)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 40), max_size=1500))
def test_encode_decode_round_trip(ids):
    ids = np.array(ids, np.int64)
    table = FrequencyTable.from_counts(np.bincount(ids))
    assert table.decode(table.encode(ids)).tolist() == ids.tolist()


def test_frame_size_is_close_to_entropy_bound(block):
    ids, _, frame = block
    counts = np.unique_counts(ids).counts
    assert 8 * len(frame) < 1.03 * counts @ np.log2(len(ids) / counts)


@pytest.mark.parametrize(
    "start, stop", [(0, None), (5, 5), (524_287, 524_289), (1_190_000, 10**9)]
)
def test_decodes_range_from_checkpoint(block, start, stop):
    ids, table, frame = block
    assert np.array_equal(table.decode(frame, start, stop), ids[start:stop])


def test_corruption_is_detected_and_does_not_affect_other_checkpoints(block):
    ids, table, frame = block
    # These frames are corrupted on purpose.
    bit_flipped = frame[:50_000] + bytes([frame[50_000] ^ 1]) + frame[50_001:]
    for corrupt_frame in (bit_flipped, frame[:-400], frame[:10], b"x" + frame[1:]):
        with pytest.raises(CorruptBlock):
            table.decode(corrupt_frame)
    assert np.array_equal(table.decode(bit_flipped, 600_000), ids[600_000:])


def test_frequency_table_rejects_mismatched_frames_and_unknown_ids(block):
    other_table = FrequencyTable.from_counts(np.array([10**15, 0, 1]))
    assert other_table.decode(other_table.encode(np.array([2, 0, 2]))).tolist() == [
        2,
        0,
        2,
    ]
    with pytest.raises(CorruptBlock):
        other_table.decode(block[2])
    with pytest.raises(ValueError, match="missing"):
        other_table.encode(np.array([1]))


def test_stores_all_token_ids_in_document_order(spark, tmp_path, encoder, tokenize):
    texts = [*EDGE_CASE_TEXTS, *(random_text(n, n) for n in range(150))]
    docs = documents(spark, texts).withColumns(
        {"start": F.lit("x"), "shard": F.lit(-1)}
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(docs, str(tmp_path), encoder, 2, text_bytes_per_block=3000)
    stored = collect_by_id(read_token_store(spark, str(tmp_path)))
    start = 0
    for doc_id, text in enumerate(texts):
        ids = [*tokenize(text), 2]
        assert (*stored[doc_id][1:3], unpack_ids(stored[doc_id].ids)) == (
            start,
            len(ids),
            ids,
        )
        start += len(ids)
    files = sorted((tmp_path / "blocks").glob("*.parquet"))
    blocks = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert 1 < len(files) < len(blocks) and sum(blocks, []) == list(range(len(texts)))
    rows_in_range = collect_by_id(read_token_store(spark, str(tmp_path), 40, 42))
    assert rows_in_range == {n: stored[n] for n in (40, 41, 42)}


def test_write_deduplicates_rows_and_fails_if_store_exists(spark, tmp_path, encoder):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "b"), (-9, "a b")], SCHEMA)
    write_token_store(docs, str(tmp_path), encoder, 2)
    with pytest.raises(AnalysisException):
        write_token_store(docs.limit(1), str(tmp_path), encoder, 2)
    stored = read_token_store(spark, str(tmp_path)).drop("ids")
    assert sorted(stored.collect()) == [(-9, 0, 3), (5, 3, 2)]


def test_handles_empty_input(spark, tmp_path, encoder):
    write_token_store(documents(spark, []), str(tmp_path), encoder, 2)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stored_token_checksums_match_source_corpus(spark, data_dir, tokenize):
    corpus_dir = str(data_dir / "sf0.001")
    stored = collect_by_id(queries.stored_tokens(spark, corpus_dir))
    assert {doc_id: row.ids_crc32 for doc_id, row in stored.items()} == {
        doc.doc_id: zlib.crc32(np.array([*tokenize(doc.text), 2], "<u4"))
        for doc in read_table(spark, corpus_dir, "documents").collect()
    }
