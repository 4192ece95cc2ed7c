"""Find license names and notices by diagonal voting.

Every word k-gram of a document is joined to its occurrences in the templates. Each match votes for
a diagonal: its position in the document minus its position in the template. An exact copy of a
template puts its votes on one diagonal, while insertions and deletions shift them to neighbouring
ones. Bands of diagonals with enough votes become candidate spans, which are then aligned with their
templates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.arrays import hash_pairs, sliding_reduce
from courtlake.llm.batches import add_batch_columns, to_list_array, map_tasks
from courtlake.llm.corpus import select_texts, deduplicate_documents
from courtlake.llm.license_templates import LICENSES, Template
from courtlake.llm.words import ALPHANUMERIC, Words
from courtlake.operators.lookup import Lookup
from courtlake.runtime import unique_name

GRAM_WORDS = 3
# The templates' k-grams are broadcast, at about 50 bytes each.
MAX_TEMPLATE_WORDS = 1_000_000

_MATCH_SCHEMA = (
    "template: int, label: string, start: bigint, end: bigint, similarity: double"
)


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template and the matching thresholds derived from its `min_percent`."""

    label: str
    min_percent: int
    words: list[bytes]
    hashes: np.ndarray

    @classmethod
    def of(cls, template: Template) -> "_Pattern":
        words = _split_words(pa.array([template.text.encode()]))
        if not len(words) or not 50 < template.min_percent <= 100:
            raise ValueError(
                f"{template} needs words, and a percentage above 50 and up to 100"
            )
        tokens = words.strings().to_pylist()
        return cls(template.label, template.min_percent, tokens, words.hashes())

    @property
    def grams(self) -> np.ndarray:
        return sliding_reduce(self.hashes, self.width, hash_pairs).view(np.int64)

    @property
    def width(self) -> int:
        return min(len(self.words), GRAM_WORDS)

    @property
    def drift(self) -> int:
        """Maximum number of inserted or deleted words allowed in a match."""
        return len(self.words) * (100 - self.min_percent) // self.min_percent

    @property
    def min_votes(self) -> int:
        """Minimum number of k-gram matches required for a candidate span.

        A substituted word breaks up to `width` k-grams, and an inserted word up to `width - 1`.
        """
        max_broken_grams = self.drift * (2 * self.width - 1)
        return max(
            len(self.words) - self.width + 1 - max_broken_grams, self.drift // 2, 1
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = LICENSES
) -> DataFrame:
    """Add `n_words` and a `licenses` array of all template matches, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Each match has the `template` index, its `label`, `start` and `end` (zero-based word offsets,
    end exclusive) and a `similarity`: the longest common subsequence length divided by the length
    of the span or template, whichever is longer. Matches may overlap. Null or empty text has none.

    Existing `n_words` and `licenses` columns are replaced. Input rows are deduplicated with
    `deduplicate_documents`.
    """
    patterns = [_Pattern.of(template) for template in templates]
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates must have between 1 and {MAX_TEMPLATE_WORDS} words in all"
        )
    docs = deduplicate_documents(docs)
    spans_col = unique_name("spans")
    spans = _candidate_spans(_find_shared_grams(select_texts(docs), patterns))
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "template"))).alias(
            spans_col
        )
    )
    return add_batch_columns(
        Lookup(spans_by_doc).join(docs, ["doc_id"], "left"),
        partial(_verify_candidates, patterns=patterns),
        f"n_words bigint, licenses array<struct<{_MATCH_SCHEMA}>>",
        F.col(spans_col).alias("spans"),
    ).drop(spans_col)


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, lower=True)


def _find_shared_grams(texts: DataFrame, patterns: list[_Pattern]) -> DataFrame:
    """Return one row per k-gram match between a document and a template."""
    widths = sorted({pattern.width for pattern in patterns})

    def hash_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            words = _split_words(batch["text"])
            hashes = words.hashes()
            for width in widths:
                window_starts, counts = words.windows(width)
                grams = sliding_reduce(hashes, width, hash_pairs)[window_starts]
                yield batch["doc_id"], to_list_array(grams.view(np.int64), counts)

    return (
        map_tasks(texts, hash_grams, "doc_id bigint, grams array<bigint>")
        .selectExpr("doc_id", "posexplode_outer(grams) AS (place, gram)")
        .join(F.broadcast(_template_grams(texts.sparkSession, patterns)), "gram")
    )


def _template_grams(spark: SparkSession, patterns: list[_Pattern]) -> DataFrame:
    rows = [
        (
            gram,
            position,
            template_index,
            pattern.width,
            pattern.drift,
            pattern.min_votes,
        )
        for template_index, pattern in enumerate(patterns)
        for position, gram in enumerate(pattern.grams)
    ]
    column_names = ["gram", "template_place", "template", "width", "drift", "min_votes"]
    return spark.createDataFrame(pa.table(list(np.array(rows).T), column_names))


def _candidate_spans(votes: DataFrame) -> DataFrame:
    """Merge neighbouring diagonals into bands, keeping those at local maxima with enough votes."""
    diagonals = votes.groupBy(
        "doc_id",
        "template",
        "drift",
        "min_votes",
        F.expr("place - template_place AS diagonal"),
    ).agg(
        F.expr("count(*) AS votes"),
        F.expr("min(place) AS start"),
        F.expr("max(place + width) AS end"),
    )
    # Scale the sort key so that diagonals within the template's drift are less than 1 apart.
    band_window = (
        Window.partitionBy("doc_id", "template")
        .orderBy(F.expr("diagonal / (drift + 0.5D)"))
        .rangeBetween(-1, 1)
    )
    rank_key = F.struct("votes", (-F.col("diagonal")).alias("lead"))
    return diagonals.select(
        "doc_id",
        "template",
        F.min("start").over(band_window).alias("start"),
        F.max("end").over(band_window).alias("end"),
        (F.sum("votes").over(band_window) >= F.col("min_votes")).alias("has_quorum"),
        (F.max(rank_key).over(band_window) == rank_key).alias("is_strongest"),
    ).filter("has_quorum AND is_strongest")


def _verify_candidates(batch: pa.RecordBatch, patterns: list[_Pattern]) -> tuple:
    words = _split_words(batch["text"])

    def verify_spans(row_index: int, spans: list[dict]) -> Iterator[dict]:
        for span in spans:
            pattern = patterns[span["template"]]
            # Pad the span: adjacent words may match without being part of a matching k-gram.
            start = max(span["start"] - pattern.drift, 0)
            end = min(span["end"] + pattern.drift, words.counts[row_index])
            candidate_words = words.strings(
                words.offsets[row_index] + np.arange(start, end)
            ).to_pylist()
            lcs_length = _lcs_length(pattern.words, candidate_words)
            max_length = max(len(pattern.words), span["end"] - span["start"])
            if 100 * lcs_length >= pattern.min_percent * max_length:
                yield span | {
                    "label": pattern.label,
                    "similarity": lcs_length / max_length,
                }

    candidates = enumerate(batch["spans"].to_pylist())
    return words.counts, [
        list(verify_spans(row_index, spans or [])) for row_index, spans in candidates
    ]


def _lcs_length(template_words: list[bytes], candidate_words: list[bytes]) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel algorithm (2004)."""
    position_masks: dict[bytes, int] = {}
    for position, word in enumerate(template_words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(template_words)) - 1
    for word in candidate_words:
        matches = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(template_words) - unmatched.bit_count()
