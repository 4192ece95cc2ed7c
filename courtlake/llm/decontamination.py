"""Detect benchmark contamination with a Wu-Manber search for the benchmark's word n-grams."""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from courtlake.llm.batches import (
    to_list_array,
    map_batches,
    broadcast_model,
    text_bytes,
)
from courtlake.llm.corpus import select_texts, deduplicate_documents
from courtlake.llm.spans import SPANS_TYPE, Spans
from courtlake.llm.words import ALPHANUMERIC, Words
from courtlake.llm.wu_manber import WuManber
from courtlake.operators.frames import union_all
from courtlake.operators.lookup import Lookup

WINDOW_WORDS = 10
# The benchmark is broadcast in blocks of about this size, with one corpus pass per block.
BENCHMARK_BYTES_PER_BLOCK = 4 * 2**20

_HITS_SCHEMA = (
    f"doc_id bigint, n_words bigint, item_ids array<string>, spans {SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_block: int = BENCHMARK_BYTES_PER_BLOCK,
) -> DataFrame:
    """Search each document for all n-grams of `window` words from the `benchmark` items.

    A shorter item is treated as a single n-gram, and an item with no words never matches. Words
    are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.

    Returns one row per document: `doc_id`, `n_words`, the distinct matched `item_ids` (sorted
    strings; a null id becomes the empty string), the matched word `spans` (zero-based, end
    exclusive), their total length `n_hit`, and `contaminated`. A null text has no words. Input
    rows are deduplicated with `deduplicate_documents`; other columns are ignored.
    """
    texts = select_texts(deduplicate_documents(docs))
    items = benchmark.select(
        F.expr("coalesce(string(item_id), '') AS item_id"), text_bytes()
    )
    items = Lookup(items.distinct())
    n_blocks = max(ceil(items.measured["bytes"] / bytes_per_block), 1)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_hits = (
        _search(texts, items.rows.filter(block_id == i), window)
        for i in range(n_blocks)
    )
    hits_df = (
        union_all(block_hits)
        .groupBy("doc_id", "n_words")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            ),
            F.expr("flatten(collect_list(spans)) AS spans"),
        )
    )
    merged_df = map_batches(hits_df, _count_hits, f"{_HITS_SCHEMA}, n_hit bigint")
    return merged_df.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by `find_contamination`."""
    flagged = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return Lookup(flagged).join(deduplicate_documents(docs), ["doc_id"], "left_anti")


class _WindowIndex:
    """Benchmark n-gram index with one matcher per length, so short items don't slow the rest."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = _split_words(items["text"].combine_chunks())
        self._vocabulary = words.strings().unique()
        symbols = self._symbols(words)
        widths = np.minimum(words.counts, window)
        self._searches = []
        for width in np.unique(widths[widths > 0]):
            counts = np.where(widths == width, words.counts - width + 1, 0)
            ngrams = np.lib.stride_tricks.sliding_window_view(symbols, width)
            patterns, pattern_ids = np.unique(
                ngrams[concat_ranges(words.offsets[:-1], counts)],
                axis=0,
                return_inverse=True,
            )
            pattern_ids, item_idx = _distinct_pairs(pattern_ids, segment_ids(counts))
            self._searches.append(
                (
                    WuManber(patterns),
                    lengths_to_offsets(np.bincount(pattern_ids)),
                    item_idx,
                )
            )

    def find(self, texts: pa.Array) -> tuple:
        """Return the word count, matched item ids and matched spans for each text."""
        words = _split_words(texts)
        symbols, doc_starts = words.padded(self._symbols(words), 1)
        spans = [np.zeros((3, 0), np.int64)]
        hits = [np.zeros((2, 0), np.int64)]
        for matcher, item_offsets, item_idx in self._searches:
            starts, pattern_ids = matcher.search(symbols)
            doc_idx = np.searchsorted(doc_starts, starts, side="right") - 1
            spans.append(
                [
                    doc_idx,
                    starts - doc_starts[doc_idx],
                    starts - doc_starts[doc_idx] + matcher.length,
                ]
            )
            doc_idx, pattern_ids = _distinct_pairs(doc_idx, pattern_ids)
            counts = item_offsets[pattern_ids + 1] - item_offsets[pattern_ids]
            hits.append(
                [
                    np.repeat(doc_idx, counts),
                    item_idx[concat_ranges(item_offsets[pattern_ids], counts)],
                ]
            )
        doc_idx, hit_items = _distinct_pairs(*np.hstack(hits))
        item_ids = to_list_array(
            self._item_ids.take(hit_items), np.bincount(doc_idx, minlength=len(texts))
        )
        return (
            words.counts,
            item_ids,
            Spans.merged(*np.hstack(spans)).as_column(len(texts)),
        )

    def _symbols(self, words: Words) -> np.ndarray:
        """Map words to one-based vocabulary ids, using 0 for out-of-vocabulary words."""
        return (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )


def _search(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index = broadcast_model(texts.sparkSession, _WindowIndex(items.toArrow(), window))
    return map_batches(
        texts, lambda b: (b["doc_id"], *index.value.find(b["text"])), _HITS_SCHEMA
    )


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, lower=True)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)


def _count_hits(batch: pa.RecordBatch) -> tuple:
    spans = Spans.of_column(batch["spans"])
    return (
        *batch.columns[:-1],
        spans.as_column(batch.num_rows),
        spans.totals(batch.num_rows),
    )
