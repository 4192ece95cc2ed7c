"""Build and parse game ids: `FKPM2023_007` is game 7 of season `FKPM2023`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def game_id(season_code: Column | str, game_code: Column | str) -> Column:
    """Join season and code with `_`. The code is zero-padded to three digits, never truncated."""
    return F.format_string("%s_%03d", season_code, game_code)


def extract_game_code(game_id: Column | str) -> Column:
    """Extract the second segment of a game id as a BIGINT; null unless it is 1 to 18 digits."""
    digits = F.regexp_extract(game_id, r"^[^_]*_([0-9]{1,18})(?:_|\z)", 1)
    return F.nullif(digits, F.lit("")).cast("bigint")
