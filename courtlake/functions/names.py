"""Normalize person names into keys that match across spelling variants."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN_LETTERS = [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
# Map uppercase letters to unaccented forms. Letters with a stroke have no Unicode decomposition.
_ACCENT_FOLDING_MAP = {"Đ": "D", "Ħ": "H", "Ł": "L", "Ø": "O"} | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in _LATIN_LETTERS
    if letter.isupper() and not unicodedata.is_normalized("NFD", letter)
}


def name_key(player_name: Column | str) -> Column:
    """Normalize `Müller, Jan`, `MULLER,  JAN ` or `Jan Müller` to `JAN MULLER`; null if empty."""
    unaccented = F.translate(
        F.upper(player_name),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    stripped = F.regexp_replace(unaccented, r"[\p{M}'’]", "")
    given_name_first = F.regexp_replace(stripped, r"(?s)^([^,]*),(.*)", "$2 $1")
    return F.nullif(
        F.trim(F.regexp_replace(given_name_first, r"[^\p{L}\p{N}]+", " ")), F.lit("")
    )


def abbreviate_given_name(key: Column | str) -> Column:
    """Shorten the given name of a `name_key` to its initial, to match names like `MULLER, J.`."""
    return F.regexp_replace(key, r"^(\S)\S* ", "$1 ")


def is_full_name(key: Column) -> Column:
    """Check whether a `name_key` has a surname and a given name longer than an initial."""
    return key.rlike(r"^\S{2,} ")
