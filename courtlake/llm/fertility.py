"""Text quality filters based on tokenization metrics from public tokenizers.

Tokenizers trained on ordinary prose split low-quality text into short tokens, fall back to raw
bytes on broken encodings, and yield low token entropy on repetitive text. Typical values vary by
language, so each language gets tolerance bands around its own corpus-wide medians. Texts with no
known language are grouped by script instead.
"""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm import text_statistics
from courtlake.llm.arrays import lengths_to_offsets, segment_sums
from courtlake.llm.batches import map_batches, broadcast_model, text_bytes
from courtlake.llm.tokens import Encoder, PieceEncoder
from courtlake.operators.lookup import Lookup
from courtlake.runtime import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Entropy grows with text length, so it is normalized by the maximum for the text's token count.
# The entropy of prose plateaus early, so that count is capped at this value.
ENTROPY_TOKENS = 128

_METRICS = (
    "chars_per_piece",
    "chars_per_token",
    "byte_fallback_share",
    "relative_entropy",
)
# Simple prose also has long tokens. Only filler such as lines of dashes exceeds this threshold.
_LONG_TOKEN_TOLERANCE = 10


@dataclass(frozen=True)
class ToleranceBands:
    """Allowed deviation of a text's metrics from the medians for its language or script.

    A band extends `spreads` interquartile ranges on either side of the median. Its width is at
    least `min_width` times the median, or `min_fallback_width`, so heavy duplication can't
    collapse it. Short texts have higher variance, so bands widen below the median length.
    If an entire group is low quality, `min_relative_entropy` is the only safeguard.
    """

    spreads: float = 3.0
    min_width: float = 0.07
    min_fallback_width: float = 0.05
    min_relative_entropy: float = 0.4


def evaluate_quality(
    docs: DataFrame,
    piece_encoder: PieceEncoder,
    encoder: Encoder,
    bands: ToleranceBands = ToleranceBands(),
) -> DataFrame:
    """Evaluate each row's text with two tokenizers, of which `piece_encoder` has byte fallback.

    Returns `doc_id`, the dominant `script` (`NONE` if there are no letters; ties are broken
    alphabetically), `peers` (`lang`, falling back to the script), the `text_statistics`, and:

    - `chars_per_piece`, `chars_per_token`, `byte_fallback_share` (excluding whitespace),
      `token_entropy` in bits and `relative_entropy`, which are all 0 for a null or empty text;
    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of them repeated;
    - `outside_bands`: any of `short_tokens`, `long_tokens`, `byte_fallback` and `low_entropy`;
    - `kept`: whether the text passes both the base checks and the band checks.

    Quartiles are accurate to two decimals and computed over all rows that aren't `base_failed`.
    Duplicate rows are counted and returned separately; other columns are ignored.
    """
    encoders = broadcast_model(docs.sparkSession, (piece_encoder, encoder))
    lang = (
        F.col("lang").cast("string")
        if "lang" in docs.columns
        else F.lit(None).cast("string")
    )
    metrics_df = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), lang, text_bytes()),
        lambda batch: (
            *batch.columns[:2],
            *_compute_metrics(batch["text"], *encoders.value),
        ),
        f"""doc_id bigint, peers string, script string, {text_statistics.SCHEMA},
            {", ".join(f"{name} double" for name in _METRICS)}, token_entropy double""",
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics_df = checkpoint(
        metrics_df.withColumns(
            {
                "peers": F.coalesce("peers", "script"),
                "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            }
        )
    )
    # Rounding reduces cardinality, so a task only holds a small histogram for each group.
    rounded = {name: F.round(name, 2) for name in _METRICS} | {
        "size": F.round(F.ln("n_words"), 1)
    }
    quartiles = [
        F.percentile(value, [0.25, 0.5, 0.75]).alias(n) for n, value in rounded.items()
    ]
    peer_groups = metrics_df.filter("NOT base_failed").groupBy("peers")
    return (
        Lookup(peer_groups.agg(F.struct(*quartiles).alias("usual")))
        .join(metrics_df, ["peers"], "left")
        .select(*metrics_df.columns, _band_violations(bands).alias("outside_bands"))
        .withColumn("kept", F.expr("NOT base_failed AND size(outside_bands) = 0"))
    )


def _band_violations(bands: ToleranceBands) -> Column:
    width_scale = F.expr("sqrt(greatest(try_divide(exp(usual.size[1]), n_words), 1))")

    def compute_deviation(name: str, min_width: float = 0) -> Column:
        """Return the signed distance from the median, scaled so the band edges are -1 and 1."""
        q1, median, q3 = (F.col("usual")[name][quartile] for quartile in range(3))
        width = F.greatest(
            (q3 - q1) * bands.spreads, median * bands.min_width, F.lit(min_width)
        )
        return F.try_divide(F.col(name) - median, width * width_scale)

    # Require both tokenizers to agree, since each has quirks such as one token per digit.
    length_deviations = compute_deviation("chars_per_piece"), compute_deviation(
        "chars_per_token"
    )
    below_min_entropy = F.col("relative_entropy") < bands.min_relative_entropy
    violations = {
        "short_tokens": F.greatest(*length_deviations) < -1,
        "long_tokens": F.least(*length_deviations) > _LONG_TOKEN_TOLERANCE,
        "byte_fallback": compute_deviation(
            "byte_fallback_share", bands.min_fallback_width
        )
        > 1,
        "low_entropy": (compute_deviation("relative_entropy") < -1) | below_min_entropy,
    }
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in violations.items()))
    )


def _compute_metrics(
    texts: pa.Array, piece_encoder: PieceEncoder, encoder: Encoder
) -> tuple:
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    n_chars = np.array([len(text) for text in decoded])
    piece_ids, n_pieces = piece_encoder.encode(texts)
    offsets = lengths_to_offsets(n_pieces)
    entropies = np.zeros(len(texts))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        probs = np.unique_counts(piece_ids[start:end]).counts / max(end - start, 1)
        entropies[row] = probs @ np.log2(1 / probs)
    return (
        _detect_dominant_scripts(decoded),
        *text_statistics.text_statistics(texts),
        n_chars / np.maximum(n_pieces, 1),
        n_chars / np.maximum(encoder.encode(texts)[1], 1),
        segment_sums(piece_encoder.is_fallback[piece_ids], offsets)
        / np.maximum(n_pieces, 1),
        entropies / np.log2(n_pieces.clip(2, ENTROPY_TOKENS)),
        entropies,
    )


def _detect_dominant_scripts(texts: list[str]) -> np.ndarray:
    """Return the most frequent script in each text.

    A letter's script is the first word of its Unicode name, such as LATIN or CJK.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    code_point_counts = np.bincount(code_points)
    letters = [cp for cp in np.flatnonzero(code_point_counts) if chr(cp).isalpha()]
    script_names = [unicodedata.name(chr(cp), "UNNAMED").split()[0] for cp in letters]
    scripts, script_ids = np.unique(np.array(script_names, str), return_inverse=True)
    script_lookup = np.zeros(len(code_point_counts), np.uint16)
    script_lookup[letters] = script_ids + 1
    dominant_ids = []
    for start, end in pairwise(
        lengths_to_offsets([len(text) for text in texts]).tolist()
    ):
        script_counts = np.bincount(script_lookup[code_points[start:end]], minlength=1)
        script_counts[0] = 0
        dominant_ids.append(script_counts.argmax())
    return np.array(["NONE", *scripts])[dominant_ids]
