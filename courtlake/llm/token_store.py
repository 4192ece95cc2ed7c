"""Store a corpus's token ids as entropy-coded blocks that can be decoded in parallel.

A store is a directory with two tables. Parquet is only the container format, which lets Spark
commit the files safely on any storage and skip the blocks that a reader doesn't need.

    blocks       sorted by doc_id within and across files: `start` (the block's token offset), the
                 `doc_ids` and `lengths` of its whole documents, `first_doc_id`, `last_doc_id`,
                 and the rANS `frame` described in `courtlake.llm.rans`
    frequencies  `token_id` and `frequency`: the table shared by all frames. It is written last,
                 so its presence marks the store as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.arrays import lengths_to_offsets
from courtlake.llm.batches import (
    BYTES_PER_BATCH,
    map_batches,
    map_tasks,
    broadcast_model,
)
from courtlake.llm.corpus import select_texts, deduplicate_documents, workspace
from courtlake.llm.rans import FrequencyTable
from courtlake.llm.tokens import Encoder

# Megabyte-sized rows need small row groups, or readers and writers would buffer hundreds of rows.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    eos_id: int,
    text_bytes_per_block: int = BYTES_PER_BATCH,
) -> None:
    """Tokenize every text, append `eos_id`, and write the ids to a new store at `path`.

    Null or empty texts encode to just `eos_id`, and empty input produces an empty store. The input
    first goes through `deduplicate_documents`; columns other than `doc_id` and `text` are ignored.
    An existing store is never overwritten.
    """
    spark = docs.sparkSession
    with workspace(spark, compression="snappy", **_LARGE_ROW_OPTIONS) as stage:
        blocks = stage(
            _build_uncompressed_blocks(docs, encoder, eos_id, text_bytes_per_block)
        )
        counts = blocks.selectExpr("inline(arrays_zip(token_ids, counts))")
        table = FrequencyTable.from_counts(
            _by_key(counts.groupBy("token_ids").sum("counts"))
        )
        shard_sizes = _by_key(blocks.groupBy("shard").sum("size"))
        broadcast_state = broadcast_model(
            spark, (table, lengths_to_offsets(shard_sizes))
        )
        encoded_blocks = map_batches(
            blocks.filter("size > 0").drop("token_ids", "counts"),
            lambda batch: _frame_blocks(batch, *broadcast_state.value),
            "shard int, start bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary",
        )
        (
            encoded_blocks.repartitionById(max(len(shard_sizes), 1), "shard")
            .sortWithinPartitions("start")
            .selectExpr(
                "*", "doc_ids[0] AS first_doc_id", "array_max(doc_ids) AS last_doc_id"
            )
            .drop("shard")
            .write.options(**_LARGE_ROW_OPTIONS)
            .parquet(f"{path}/blocks", compression="none")
        )
    frequencies = table.frequencies.astype(np.int64)
    arrow_table = pa.table(
        {"token_id": np.arange(len(frequencies)), "frequency": frequencies}
    )
    spark.createDataFrame(arrow_table).coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_store(
    spark: SparkSession,
    path: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read all documents, or an inclusive `doc_id` range. A checksum mismatch fails the job.

    Returns `doc_id`, `start` (the document's token offset in the store), `n_tokens` and `ids`
    (little-endian unsigned 32-bit integers).
    """
    frequencies = spark.read.parquet(f"{path}/frequencies").select(
        "token_id", "frequency"
    )
    broadcast_table = broadcast_model(spark, FrequencyTable(_by_key(frequencies)))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for start, doc_ids, lengths, frame in (
            row for b in batches for row in zip(*b.columns)
        ):
            doc_ids = doc_ids.values.to_numpy()
            first = np.searchsorted(doc_ids, first_doc_id)
            end = np.searchsorted(doc_ids, last_doc_id, side="right")
            if first < end:
                offsets = lengths_to_offsets(lengths.values.to_numpy())[first : end + 1]
                ids = broadcast_table.value.decode(
                    frame.as_py(), offsets[0], offsets[-1]
                )
                doc_tokens = list(map(bytes, np.split(ids, offsets[1:-1] - offsets[0])))
                yield doc_ids[first:end], start.as_py() + offsets[:-1], np.diff(
                    offsets
                ), doc_tokens

    blocks = (
        spark.read.parquet(f"{path}/blocks")
        .filter(
            (F.col("last_doc_id") >= first_doc_id)
            & (F.col("first_doc_id") <= last_doc_id)
        )
        .select("start", "doc_ids", "lengths", "frame")
    )
    return map_tasks(
        blocks,
        decode_blocks,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _build_uncompressed_blocks(
    docs: DataFrame, encoder: Encoder, eos_id: int, max_bytes: int
) -> DataFrame:
    """Tokenize `docs` into blocks of ids, each packed into the smallest integer type that fits.

    A `shard` is a range partition of doc_ids, and `start` is the token offset within it. Each shard
    ends with an empty block that holds its token id histogram.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        start, counts = 0, np.zeros(0, np.int64)
        for batch in batches:
            ids, lengths = broadcast_encoder.value.encode(batch["text"], eos_id)
            shard, doc_ids = batch["shard"][0].as_py(), batch["doc_id"].to_numpy()
            packed = ids.astype(
                np.min_scalar_type(ids.max()).newbyteorder("<")
            ).tobytes()
            yield [
                [value]
                for value in (shard, start, len(ids), doc_ids, lengths, [], [], packed)
            ]
            start += len(ids)
            previous_counts, counts = counts, np.bincount(ids, minlength=len(counts))
            counts[: len(previous_counts)] += previous_counts
        if start:
            seen_ids = np.flatnonzero(counts)
            yield [
                [value]
                for value in (shard, start, 0, [], [], seen_ids, counts[seen_ids], b"")
            ]

    sorted_texts = (
        select_texts(deduplicate_documents(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
    )
    schema = """
        shard int, start bigint, size bigint, doc_ids array<bigint>, lengths array<bigint>,
        token_ids array<bigint>, counts array<bigint>, ids binary"""
    return map_tasks(sorted_texts, tokenize, schema, max_bytes)


def _frame_blocks(
    batch: pa.RecordBatch, table: FrequencyTable, shard_starts: np.ndarray
) -> tuple:
    starts = shard_starts[batch["shard"].to_numpy()] + batch["start"].to_numpy()
    frames = [
        table.encode(np.frombuffer(ids, f"<u{len(ids) // size}"))
        for ids, size in zip(
            (ids.as_buffer() for ids in batch["ids"]), batch["size"].to_pylist()
        )
    ]
    return batch["shard"], starts, batch["doc_ids"], batch["lengths"], frames


def _by_key(pairs: DataFrame) -> np.ndarray:
    """Collect (key, value) rows into a dense array indexed by key (a token or partition id)."""
    keys, values = (column.to_numpy() for column in pairs.toArrow().columns)
    dense = np.zeros(keys.max(initial=-1) + 1, np.int64)
    dense[keys] = values
    return dense
