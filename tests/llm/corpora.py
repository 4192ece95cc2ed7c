"""Small test corpora. All text is synthetic."""

import random
import re
import string
import struct

SCHEMA = "doc_id bigint, text string"
NON_BLANK = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\twords\r\n",
    "ÉCOLE école Straße 東京 😀 no break  wide 　 \x85 \x1c space",
    "nul\x00byte nul\x00\x00byte \x00",
    "x" * 70_000,
    "again " * 3000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, pattern=NON_BLANK, lower=False):
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or ""
    )


def random_text(seed, num_words, vocabulary=5000):
    """Generate random words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    """Return `text` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{seed}x{i}"] * rng.randrange(2)
    return " ".join(words)


def documents(spark, texts):
    """Build a DataFrame with one row per text, in random order, using list indexes as IDs."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def unpack_ids(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))
