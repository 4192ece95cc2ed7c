"""Normalize the feed's free-text phases and map them to competition stages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULAR_SEASON = "REGULARSEASON"
FINAL_FOUR = "final_four"
UNKNOWN = "unknown"

# Label prefixes for each competition stage.
BUCKET_PREFIXES = {
    "regular_season": ("Reg",),
    "top32": ("Last32",),
    "top16": ("Top", "Last16", "Eight"),
    "playoff": ("Play",),
    FINAL_FOUR: ("FinalFour",),
    "quarter_finals": ("Quarter",),
    "semi_finals": ("Semi",),
    "finals": ("Finals",),
}
BUCKETS = (*BUCKET_PREFIXES, UNKNOWN)


def _first_two_words(raw_phase: Column | str) -> Column:
    """Return the first two space-delimited tokens. Consecutive spaces produce an empty token."""
    return F.substring_index(raw_phase, " ", 2)


def phase_code(raw_phase: Column | str) -> Column:
    """The form that silver stores: `Regular Season group b` gives `REGULARSEASON`."""
    return F.upper(F.replace(_first_two_words(raw_phase), F.lit(" ")))


def phase_label(raw_phase: Column | str) -> Column:
    """Return the display label: `FINAL FOUR` becomes `FinalFour`."""
    return F.replace(F.initcap(F.lower(_first_two_words(raw_phase))), F.lit(" "))


def phase_bucket(label: Column) -> Column:
    """Map a label to its competition stage, or `unknown` if none matches."""
    stage_cases = [
        F.when(label.rlike(f"^(?:{'|'.join(prefixes)})"), bucket)
        for bucket, prefixes in BUCKET_PREFIXES.items()
    ]
    return F.coalesce(*stage_cases, F.lit(UNKNOWN))
