"""Explicit schemas for every layer, and the mapping from feed keys to silver columns.

Schemas are never inferred, so column types stay stable across batches.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()

# The three documents that the feed serves for each game.
HEADER = "Header"
BOXSCORE = "Boxscore"
COMPARISON = "Comparison"
APIS = (HEADER, BOXSCORE, COMPARISON)

STATUS_OK = 200
STATUS_THROTTLED = 429

SIDES = ("a", "b")
QUARTERS = (1, 2, 3, 4)
SHOTS = ("two_points", "three_points", "free_throws")
UNITS = ("starters", "bench")
UNIT_STATS = ("turnovers", "steals", "assists", "points")
UNIT_COLUMNS = tuple(
    f"{stat}_{unit}_{side}" for stat in UNIT_STATS for side in SIDES for unit in UNITS
)


class Field(NamedTuple):
    """A silver column. `key` is the source key in the feed, or None for a derived column."""

    name: str
    type: DataType
    key: str | None = None


HEADER_FIELDS = (
    Field("game_id", STRING),
    Field("game", STRING),
    Field("date", STRING),
    Field("round", INT),
    Field("phase", STRING),
    Field("season_code", STRING),
    Field("score_a", BIGINT, "ScoreA"),
    Field("score_b", BIGINT, "ScoreB"),
    Field("team_a", STRING, "TeamA"),
    Field("team_b", STRING, "TeamB"),
    Field("team_id_a", STRING, "CodeTeamA"),
    Field("team_id_b", STRING, "CodeTeamB"),
    Field("coach_a", STRING, "CoachA"),
    Field("coach_b", STRING, "CoachB"),
    Field("game_time", STRING, "GameTime"),
    Field("remaining_partial_time", STRING, "RemainingPartialTime"),
    Field("referee_1", STRING, "Referee1"),
    Field("referee_2", STRING, "Referee2"),
    Field("referee_3", STRING, "Referee3"),
    Field("stadium", STRING, "Stadium"),
    Field("capacity", STRING, "Capacity"),
    Field("w_id", STRING, "wid"),
    Field("fouls_a", BIGINT, "FoultsA"),
    Field("fouls_b", BIGINT, "FoultsB"),
    Field("timeouts_a", BIGINT, "TimeoutsA"),
    Field("timeouts_b", BIGINT, "TimeoutsB"),
    *(
        Field(
            f"score_quarter_{quarter}_{side}",
            BIGINT,
            f"ScoreQuarter{quarter}{side.upper()}",
        )
        for quarter in QUARTERS
        for side in SIDES
    ),
    *(
        Field(f"score_extra_time_{n}_{side}", BIGINT)
        for n in (1, 2, 3, 4)
        for side in SIDES
    ),
)

COUNT_FIELDS = (
    Field("points", BIGINT, "Points"),
    Field("two_points_made", BIGINT, "FieldGoalsMade2"),
    Field("two_points_attempted", BIGINT, "FieldGoalsAttempted2"),
    Field("three_points_made", BIGINT, "FieldGoalsMade3"),
    Field("three_points_attempted", BIGINT, "FieldGoalsAttempted3"),
    Field("free_throws_made", BIGINT, "FreeThrowsMade"),
    Field("free_throws_attempted", BIGINT, "FreeThrowsAttempted"),
    Field("offensive_rebounds", BIGINT, "OffensiveRebounds"),
    Field("defensive_rebounds", BIGINT, "DefensiveRebounds"),
    Field("total_rebounds", BIGINT, "TotalRebounds"),
    Field("assists", BIGINT, "Assistances"),
    Field("steals", BIGINT, "Steals"),
    Field("turnovers", BIGINT, "Turnovers"),
    Field("blocks_favour", BIGINT, "BlocksFavour"),
    Field("blocks_against", BIGINT, "BlocksAgainst"),
    Field("fouls_committed", BIGINT, "FoulsCommited"),
    Field("fouls_received", BIGINT, "FoulsReceived"),
    Field("valuation", BIGINT, "Valuation"),
    Field("plus_minus", BIGINT, "Plusminus"),
)
COUNT_COLUMNS = tuple(field.name for field in COUNT_FIELDS)

BOX_SCORE_FIELDS = (
    Field("game_player_id", STRING),
    Field("game_id", STRING),
    Field("game", STRING),
    Field("round", INT),
    Field("phase", STRING),
    Field("season_code", STRING),
    Field("player_id", STRING, "Player_ID"),
    Field("is_starter", DOUBLE, "IsStarter"),
    Field("is_playing", DOUBLE, "IsPlaying"),
    Field("team_id", STRING, "Team"),
    Field("dorsal", STRING, "Dorsal"),
    Field("player", STRING, "Player"),
    Field("minutes", STRING, "Minutes"),
    *COUNT_FIELDS,
)

COMPARISON_FIELDS = (
    Field("game_id", STRING),
    Field("round", INT),
    Field("phase", STRING),
    Field("season_code", STRING),
    Field("defensive_rebounds_a", BIGINT, "DefensiveReboundsA"),
    Field("offensive_rebounds_a", BIGINT, "OffensiveReboundsA"),
    Field("defensive_rebounds_b", BIGINT, "DefensiveReboundsB"),
    Field("offensive_rebounds_b", BIGINT, "OffensiveReboundsB"),
    *(Field(name, BIGINT, name.title().replace("_", "")) for name in UNIT_COLUMNS),
    Field("max_a", BIGINT, "maxA"),
    Field("max_b", BIGINT, "maxB"),
    Field("max_lead_a", BIGINT, "maxLeadA"),
    Field("max_lead_b", BIGINT, "maxLeadB"),
)

PLAYER_METRICS = (
    "points_average",
    "two_points_percentage",
    "three_points_percentage",
    "free_throw_percentage",
    "average_offensive_rebounds",
    "average_defensive_rebounds",
    "average_total_rebounds",
    "average_assists",
    "average_steals",
)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _schema_from_fields(fields: Iterable[Field]) -> StructType:
    return schema(**{field.name: field.type for field in fields})


GAME_KEY = ("season_code", "game_code")
RESPONSE_KEY = (*GAME_KEY, "api", "ingestion_time", "attempt")
PLAYER_SEASON_KEY = ("player_id", "season_code")

RESPONSES_SCHEMA = schema(
    season_code=STRING,
    game_code=BIGINT,
    api=STRING,
    attempt=INT,
    status_code=INT,
    ingestion_time=STRING,
    body=STRING,
)
REQUESTS_SCHEMA = schema(
    request_id=BIGINT,
    competition=STRING,
    requested_at=TimestampNTZType(),
    season_codes=ArrayType(STRING),
    game_code_start=BIGINT,
    failed_extractions_limit=INT,
)
BRONZE_SCHEMA = schema(
    season_code=STRING,
    game_code=BIGINT,
    api=STRING,
    ingestion_time=STRING,
    raw_json=STRING,
)
BRONZE_HISTORY_SCHEMA = schema(
    season_code=STRING,
    game_code=BIGINT,
    api=STRING,
    ingestion_time=STRING,
    attempt=INT,
    raw_json=STRING,
)
FAILURES_SCHEMA = schema(
    season_code=STRING, game_code=BIGINT, api=STRING, status_code=INT, reason=STRING
)
HEADERS_SCHEMA = _schema_from_fields(HEADER_FIELDS)
BOX_SCORES_SCHEMA = _schema_from_fields(BOX_SCORE_FIELDS)
COMPARISONS_SCHEMA = _schema_from_fields(COMPARISON_FIELDS)
PLAYER_STATS_SCHEMA = schema(
    player_id=STRING,
    player=STRING,
    season_code=STRING,
    **dict.fromkeys(PLAYER_METRICS, DOUBLE),
)
