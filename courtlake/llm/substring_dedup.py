"""Exact substring deduplication of a corpus using per-shard FM-indexes.

Searching every shard for every document would be quadratic, so shards are partitioned by content.
The anchor (minimizer) of a word window is the minimum hash of its shorter n-grams, and consecutive
windows with the same anchor form a passage. Equal windows have equal anchors, so a passage with a
unique anchor contains no duplicates, and any other only needs to be searched in its anchor's shard.
Hashes are used only for partitioning. Duplicates are identified by comparing the words themselves.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.arrays import (
    hash_pairs,
    segment_ids,
    concat_ranges,
    run_start_mask,
    sliding_reduce,
)
from courtlake.llm.batches import add_batch_columns, map_batches, map_tasks
from courtlake.llm.corpus import select_texts, deduplicate_documents, workspace
from courtlake.llm.fm_index import FMIndex
from courtlake.llm.spans import SPANS_TYPE, Spans
from courtlake.llm.words import Words
from courtlake.runtime import checkpoint, unique_name

WINDOW_WORDS = 20
BYTES_PER_SHARD = 2**20
# Anchors above this limit are hot keys. To avoid skew, their windows are partitioned by window hash.
MAX_PASSAGES_PER_ANCHOR = 1000

_PASSAGES_SCHEMA = "anchor bigint, doc_id bigint, start bigint, text binary"


class _Passages(NamedTuple):
    """The anchor, document index, first word index and window count of each passage in a batch."""

    anchors: np.ndarray
    docs: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "_Passages":
        return _Passages(*(column[indexer] for column in self))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = MAX_PASSAGES_PER_ANCHOR
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start position in the input text. Words are split
    on ASCII whitespace and compared exactly. Each word is removed with its trailing whitespace;
    everything else is preserved, and null, empty and short texts are unchanged. Anchors with more
    than `crowd` passages are treated as hot keys.

    Adds `n_words` (before removal), `n_removed` and `removed_spans` (zero-based, half-open word
    ranges), replacing columns of those names. The input first goes through `deduplicate_documents`.
    """
    docs = deduplicate_documents(docs)
    temp_col = unique_name("spans")
    spans = _find_repeated_spans(select_texts(docs), window, crowd).toDF(
        "doc_id", temp_col
    )
    cleaned = add_batch_columns(
        docs.join(spans, "doc_id", "left"),
        _remove_spans,
        f"{temp_col} binary, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}",
        F.col(temp_col).alias("spans"),
    )
    return cleaned.withColumn(
        "text", F.coalesce(F.col(temp_col).cast("string"), "text")
    ).drop(temp_col)


def drop_repeated_passages(docs: DataFrame, **options: int) -> DataFrame:
    """Apply `remove_repeated_passages`, keeping the input columns and recomputing any `n_chars`.

    Documents with all words removed are dropped. Documents with none removed are unchanged.
    """
    packed = docs.select(
        "doc_id", "text", F.expr("struct(* EXCEPT (text))").alias("others")
    )
    cleaned = remove_repeated_passages(packed, **options).filter(
        "n_removed < n_words OR n_words = 0"
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, n_chars).otherwise(
            columns["n_chars"]
        )
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def _find_repeated_spans(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return the duplicate word spans of each document that has any. Spans may overlap."""
    anchors = map_batches(
        texts, partial(_extract_anchors, window=window), "anchor bigint, doc_id bigint"
    )
    with workspace(texts.sparkSession) as stage:
        repeated_anchors = stage(anchors.groupBy("anchor").count().filter("count > 1"))
        anchors_by_doc = stage(
            anchors.join(repeated_anchors, "anchor")
            .groupBy("doc_id")
            .agg(
                F.expr(
                    f"collect_list(anchor) FILTER (WHERE count <= {crowd}) AS ordinary"
                ),
                F.expr(
                    f"collect_list(anchor) FILTER (WHERE count > {crowd}) AS crowded"
                ),
            )
        )
        candidates = texts.join(anchors_by_doc, "doc_id")
        passages = map_tasks(
            candidates, partial(_route_passages, window=window), _PASSAGES_SCHEMA
        )
        shards = passages.repartition("anchor").sortWithinPartitions(
            "anchor", "doc_id", "start"
        )
        spans = map_tasks(
            shards,
            partial(_search_shards, window=window),
            "doc_id bigint, start bigint, end bigint",
            BYTES_PER_SHARD,
        )
        return checkpoint(
            spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")))
        )


def _split_passages(words: Words, hashes: np.ndarray, window: int) -> _Passages:
    ngram_size = max(2 * window // 5, 1)
    n_ngrams = window - ngram_size + 1
    starts, counts = words.windows(window)
    doc_indices = segment_ids(counts)
    ngram_hashes = sliding_reduce(hashes, ngram_size, hash_pairs)
    anchors = sliding_reduce(ngram_hashes, n_ngrams, np.minimum)[starts]
    # Each new occurrence of an anchor starts a passage, so no passage contains duplicate windows.
    boundaries = np.flatnonzero(
        run_start_mask(anchors, doc_indices)
        | (ngram_hashes[starts + n_ngrams - 1] == anchors)
    )
    window_counts = np.diff(boundaries, append=len(starts))
    return _Passages(
        anchors[boundaries].view(np.int64),
        doc_indices[boundaries],
        starts[boundaries],
        window_counts,
    )


def _extract_anchors(batch: pa.RecordBatch, window: int) -> tuple:
    words = Words(batch["text"])
    passages = _split_passages(words, words.hashes(), window)
    return passages.anchors, batch["doc_id"].take(passages.docs)


def _route_passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Yield the passages with repeated anchors, keyed for the shuffle.

    Windows of hot anchors are first checked for duplicates on the map side. Known duplicates are
    emitted with empty text and a salted key, so few copies of a hot window reach its shard.
    """
    for batch in batches:
        batch = batch.sort_by("doc_id")
        words = Words(batch["text"])
        hashes = words.hashes()
        passages = _split_passages(words, hashes, window)
        regular_passages, hot_passages = (
            passages.select(
                np.asarray(pc.is_in(passages.anchors, batch[column].flatten()))
            )
            for column in ("ordinary", "crowded")
        )
        yield _passage_rows(batch, words, regular_passages, window)
        window_starts = concat_ranges(hot_passages.firsts, hot_passages.windows)
        window_hashes = sliding_reduce(hashes, window, hash_pairs)[window_starts].view(
            np.int64
        )
        doc_indices = np.repeat(hot_passages.docs, hot_passages.windows)
        hot_windows = _Passages(
            window_hashes, doc_indices, window_starts, np.ones_like(window_starts)
        )
        windows_per_shard = BYTES_PER_SHARD // (4 * window) + 1
        for offset in range(0, len(window_starts), windows_per_shard):
            chunk = hot_windows.select(slice(offset, offset + windows_per_shard))
            anchors, doc_ids, starts, texts = _passage_rows(batch, words, chunk, window)
            is_duplicate = (
                np.bincount(_search_passages(texts, window).rows, minlength=len(texts))
                > 0
            )
            anchors = np.where(
                is_duplicate, hash_pairs(doc_ids, starts).view(np.int64), anchors
            )
            yield anchors, doc_ids, starts, pc.if_else(is_duplicate, b"", texts)


def _passage_rows(
    batch: pa.RecordBatch, words: Words, passages: _Passages, window: int
) -> tuple:
    return (
        passages.anchors,
        batch["doc_id"].to_numpy()[passages.docs],
        passages.firsts - words.offsets[passages.docs],
        words.phrases(passages.firsts, passages.windows + window - 1),
    )


def _search_shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Yield duplicate spans, treating each batch as a shard.

    An anchor can span batches, so the last anchor's distinct passages carry over to the next shard.
    """
    carryover = []
    for batch in batches:
        is_known_duplicate = pc.equal(batch["text"], b"")
        duplicates = batch.filter(is_known_duplicate)
        yield duplicates["doc_id"], duplicates["start"], pc.add(
            duplicates["start"], window
        )
        shard = pa.concat_batches(
            [*carryover, batch.filter(pc.invert(is_known_duplicate))]
        )
        if not shard.num_rows:
            continue
        passage_indices, starts, ends = _search_passages(shard["text"], window)
        offsets = shard["start"].to_numpy()[passage_indices]
        yield shard["doc_id"].take(passage_indices), offsets + starts, offsets + ends
        last_group = shard.filter(pc.equal(shard["anchor"], shard["anchor"][-1]))
        carryover = [
            last_group.take(
                pc.index_in(last_group["text"].unique(), last_group["text"])
            )
        ]


def _search_passages(passages: pa.Array, window: int) -> Spans:
    """Search `passages` against their own FM-index and return the spans that occur earlier.

    Each passage is searched in full, then the first occurrence of each is searched again from the
    end of each of its windows. Among searches that match the same index rows, the first is the
    original and the rest are duplicates.
    """
    words = Words(passages)
    sizes = words.counts
    text, offsets = words.padded(words.symbols(), 1)
    index = FMIndex(text, int(sizes.max()))

    passage_matches = index.matching_statistics(
        text, offsets + sizes, sizes, np.zeros_like(sizes)
    )
    groups = np.unique_all(passage_matches.rows * (sizes.max() + 1) + sizes)
    is_duplicate = groups.indices[groups.inverse_indices] < np.arange(len(sizes))

    window_counts = np.where(is_duplicate, 0, sizes - window + 1)
    passage_indices = segment_ids(window_counts)
    ends = concat_ranges(window, window_counts)
    limits = np.full_like(ends, window)
    self_match_counts = groups.counts[groups.inverse_indices][passage_indices]
    window_matches = index.matching_statistics(
        text, offsets[passage_indices] + ends, limits, self_match_counts
    )
    full_matches = np.flatnonzero(window_matches.lengths >= window)
    duplicate_windows = np.delete(
        full_matches, np.unique_all(window_matches.rows[full_matches]).indices
    )

    duplicate_passages = np.flatnonzero(is_duplicate)
    return Spans.merged(
        np.concatenate([duplicate_passages, passage_indices[duplicate_windows]]),
        np.concatenate(
            [np.zeros_like(duplicate_passages), ends[duplicate_windows] - window]
        ),
        np.concatenate([sizes[duplicate_passages], ends[duplicate_windows]]),
    )


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    """Return each row's cleaned text (null if unchanged), word count, removed count and spans."""
    words = Words(batch["text"])
    doc_indices, starts, ends = spans = Spans.of_column(batch["spans"])
    text_ends = words.text_starts[1:] - 1
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[doc_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[doc_indices] + ends], text_ends[doc_indices]
    )
    cleaned_texts = [None] * batch.num_rows
    for row, first, count in zip(
        *np.unique(doc_indices, return_index=True, return_counts=True)
    ):
        retained_ranges = zip(
            [words.text_starts[row], *byte_ends[first : first + count]],
            [*byte_starts[first : first + count], text_ends[row]],
        )
        cleaned_texts[row] = b"".join(
            words.data[start:end] for start, end in retained_ranges
        )
    return (
        cleaned_texts,
        words.counts,
        spans.totals(batch.num_rows),
        spans.as_column(batch.num_rows),
    )
