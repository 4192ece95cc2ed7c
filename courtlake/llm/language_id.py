"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored slot by slot, so one lookup returns a bit mask of all languages that contain an n-gram.
The predicted language is the one with the most hits, after correcting for false positives and for
the rare n-grams excluded from each filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from courtlake.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sliding_reduce,
    segment_sums,
)
from courtlake.llm.batches import (
    add_batch_columns,
    map_batches,
    broadcast_model,
    text_bytes,
)
from courtlake.llm.corpus import workspace

UNDETERMINED = "und"
MIN_SCORE = 0.4
NGRAM_SIZES = (2, 4)
SLOTS_PER_NGRAM = 8
# Minimum relative frequency for an n-gram to enter a language's filter. Bounds the filter size.
MIN_FREQUENCY = 1e-6
# Exclude n-grams that are much more frequent in another language, as in quoted or mislabelled text.
MIN_SHARE_OF_PEAK = 0.2
# If few n-grams reach MIN_FREQUENCY, include rarer ones until this fraction of all occurrences is
# covered. This equals half of the 2-grams, since 4-grams rarely repeat in a large alphabet.
MIN_RETAINED_SHARE = 0.25
MAX_LANGUAGES = 512
# Cap the combined filters at 64 MB. Fuller filters only need a larger false-positive correction.
MAX_FILTER_BITS = 2**29

_BYTES_PER_BATCH = 2**20
# Three bit ranges of an n-gram's 64-bit hash serve as the filters' hash functions.
_HASH_SHIFTS = (0, 20, 40)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """The Bloom filters of `languages`: bit `i` of each row of `masks` belongs to language `i`.

    `retained_shares` holds the fraction of each language's n-gram occurrences that pass the
    frequency cutoff. It is an upper bound on the expected hit rate for text in that language.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    retained_shares: np.ndarray

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated n-gram hit rate per language, and its n-gram count."""
        hits = np.zeros((len(texts), self.masks.shape[1], 8))
        totals = np.zeros(len(texts), np.int64)
        for ngrams, counts in _hash_ngrams(texts):
            masks = np.bitwise_and.reduce(
                [
                    self.masks.take(slot, axis=0)
                    for slot in _slots(ngrams, len(self.masks))
                ]
            )
            bin_offsets = 256 * segment_ids(counts)
            for byte_index, byte_values in enumerate(masks.T):
                histogram = np.bincount(
                    bin_offsets + byte_values, minlength=256 * len(texts)
                )
                hits[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
            totals += counts
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        hit_rates = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates)
        return hit_rates.clip(0, 1), totals


def train_filters(docs: DataFrame) -> LanguageFilters:
    """Train filters on the full `text` of every row with a non-null `lang`, including duplicates.

    Languages whose texts contain no letters are skipped. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_bytes()
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, ngram bigint, n bigint", _BYTES_PER_BATCH
    )
    with workspace(docs.sparkSession) as stage:
        counts = stage(
            partial_counts.groupBy("lang", "ngram").agg(F.expr("sum(n) AS n"))
        )
        retention_cutoff = F.percentile("n", 1 - MIN_RETAINED_SHARE, F.col("n"))
        lang_stats = counts.groupBy("lang").agg(
            F.expr("sum(n) AS total"),
            F.expr("count(*) AS kinds"),
            F.least(F.sum("n") * MIN_FREQUENCY, retention_cutoff).alias("min_n"),
        )
        lang_stats = sorted(lang_stats.take(MAX_LANGUAGES + 1))
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        counts = _with_frequencies(counts, lang_stats)
        common_stats = counts.filter("is_common").groupBy("slice")
        common_stats = sorted(
            common_stats.agg(
                F.expr("sum(n) AS n"), F.expr("count(*) AS kinds")
            ).collect()
        )
        mask_bytes = len(lang_stats) // 8 + 1
        max_ngrams = min(
            max((stats.kinds for stats in lang_stats), default=1),
            round(1 / MIN_FREQUENCY),
        )
        max_ngrams = max([max_ngrams, *(common.kinds for common in common_stats)])
        num_slots = min(
            2 * SLOTS_PER_NGRAM * max_ngrams, MAX_FILTER_BITS // (8 * mask_bytes)
        )
        num_slots = 2 ** (num_slots.bit_length() - 1)
        masks = _build_bloom_masks(
            _select_typical_ngrams(counts), num_slots, mask_bytes
        )
    fill_ratios = [
        np.mean(masks[:, bit // 8] >> bit % 8 & 1) for bit in range(len(lang_stats))
    ]
    false_positive_rates = np.array(fill_ratios) ** len(_HASH_SHIFTS)
    retained_shares = np.array(
        [
            common.n / stats.total
            for common, stats in zip(common_stats, lang_stats, strict=True)
        ]
    )
    languages = tuple(stats.lang for stats in lang_stats)
    return LanguageFilters(languages, masks, false_positive_rates, retained_shares)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as `lang_pred` and its n-gram hit rate as `score`.

    The score is normalized by the language's retained share and capped at 1, so it doesn't drop as
    more training data pushes more n-grams below the frequency cutoff.

    Only `text` is read, and each row is scored independently. The result is `und` with score 0 if
    the text is null or has no letters, or if the filters contain no languages. Ties are broken by
    hit rate, then by language sort order. Existing `lang_pred` and `score` columns are replaced.
    """
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    return add_batch_columns(
        docs,
        lambda batch: _predict(broadcast_filters.value, batch["text"]),
        "lang_pred string, score double",
        max_bytes=_BYTES_PER_BATCH // 4,
    )


def drop_unknown_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows for which `identify_language` predicts a language with at least `min_score`.

    Rows are returned unchanged. If the filters contain no languages, no rows are dropped.
    """
    if not filters.languages:
        return docs
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), filters
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_known).select("row.*")


def _predict(filters: LanguageFilters, texts: pa.Array) -> tuple:
    if not filters.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    hit_rates, totals = filters.coverage(texts)
    scores = np.minimum(hit_rates / filters.retained_shares, 1)
    max_scores = scores.max(axis=1)
    best_indices = np.where(scores == max_scores[:, None], hit_rates, -1).argmax(axis=1)
    best_indices = np.where(totals > 0, best_indices, len(filters.languages))
    return pa.array([*filters.languages, UNDETERMINED]).take(best_indices), max_scores


def _with_frequencies(counts: DataFrame, lang_stats: list[Row]) -> DataFrame:
    """Add the language index (`slice`), per-language n-gram `frequency` and `is_common` flag."""
    languages = F.lit([stats.lang for stats in lang_stats]).cast("array<string>")
    totals = F.lit([stats.total for stats in lang_stats]).cast("array<bigint>")
    min_counts = F.lit([stats.min_n for stats in lang_stats]).cast("array<double>")
    return (
        counts.withColumn(
            "slice", F.array_position(languages, F.col("lang")).cast("int") - 1
        )
        .withColumn("frequency", F.col("n") / F.get(totals, "slice"))
        .withColumn("is_common", F.col("n") >= F.get(min_counts, "slice"))
    )


def _select_typical_ngrams(counts: DataFrame) -> DataFrame:
    """Keep common n-grams with at least `MIN_SHARE_OF_PEAK` of their peak frequency."""
    peak_frequency = F.max("frequency").over(Window.partitionBy("ngram"))
    with_threshold = counts.withColumn("least", peak_frequency * MIN_SHARE_OF_PEAK)
    return with_threshold.filter("is_common AND frequency >= least")


def _build_bloom_masks(
    ngrams: DataFrame, num_slots: int, mask_bytes: int
) -> np.ndarray:
    """Set the bits of every `ngram` in its language's `slice`, and collect them as 64-bit words."""
    bit_positions = [
        F.shiftright("ngram", shift).bitwiseAND(num_slots - 1) * 8 * mask_bytes
        + F.col("slice")
        for shift in _HASH_SHIFTS
    ]
    nonzero_words = (
        ngrams.select(F.explode(F.array(*bit_positions)).alias("bit"))
        .groupBy(F.expr("bit DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    words = np.zeros(num_slots * mask_bytes // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(num_slots, mask_bytes)


def _slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    return [(ngrams >> shift) & (num_slots - 1) for shift in _HASH_SHIFTS]


def _count_ngrams(batch: pa.RecordBatch) -> tuple:
    languages = batch["lang"].unique()
    counts_by_language = []
    for language in languages:
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        counts_by_language.append(
            np.unique_counts(
                np.concatenate([ngrams for ngrams, _ in _hash_ngrams(texts)])
            )
        )
    ngrams, counts = zip(*counts_by_language)
    ngram_languages = languages.take(segment_ids([len(hashes) for hashes in ngrams]))
    return ngram_languages, np.concatenate(ngrams), np.concatenate(counts)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated n-gram hashes and the per-text counts for each n-gram size."""
    letters, lengths = _normalize_letters(texts)
    for size in NGRAM_SIZES:
        counts = np.maximum(lengths - size + 1, 0)
        hashes = sliding_reduce(letters, size, hash_pairs)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ]
        yield hashes.view(np.int64), counts


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all letters, and each text's normalized length.

    A single 0 is placed before, between and after the runs of letters.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lowercase_table = np.bincount(code_points)
    for code_point in np.flatnonzero(lowercase_table):
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_table[code_points]
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask].view(np.uint64), segment_sums(keep_mask, offsets)
