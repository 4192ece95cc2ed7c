"""Per-text word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtlake.llm.arrays import hash_pairs, segment_ids, run_start_mask, sliding_reduce
from courtlake.llm.spans import Spans
from courtlake.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint,
    n_dup_lines bigint, n_repeat_words bigint"""

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def count_characters(text: bytes, exclude: bytes = b"") -> int:
    """Count the code points in UTF-8 `text`, ignoring the ASCII characters in `exclude`."""
    return len(text.translate(None, _UTF8_CONTINUATION_BYTES + exclude))


def text_statistics(texts: pa.Array) -> tuple:
    """Compute the `SCHEMA` columns for each text. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by `REPEAT_WORDS`-grams repeated within the text, including the first occurrence.
    """
    words, raw_texts = Words(texts), texts.to_pylist()
    return (
        words.counts,
        [count_characters(text, _WHITESPACE_BYTES) for text in raw_texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are compared by 64-bit hashes, which only need to be collision-free within a batch.
    """
    starts, counts = words.windows(REPEAT_WORDS)
    rows = segment_ids(counts)
    hashes = hash_pairs(
        sliding_reduce(words.hashes(), REPEAT_WORDS, hash_pairs)[starts], rows
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = np.asarray(
        pc.is_in(hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)]))
    )
    spans = Spans.merged(
        rows[is_repeated], starts[is_repeated], starts[is_repeated] + REPEAT_WORDS
    )
    return spans.totals(len(counts))
