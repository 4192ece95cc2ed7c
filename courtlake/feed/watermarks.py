"""Compute per-season watermarks for incremental loads and resolve the ingest job's arguments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.feed.seasons import DEFAULT_FAILURE_LIMIT, FIRST_GAME_CODE
from courtlake.functions.dates import run_stamp, season_year_at
from courtlake.functions.ids import extract_game_code
from courtlake.operators.frames import union_all
from courtlake.operators.lookup import Lookup
from courtlake.schemas import GAME_KEY, STATUS_THROTTLED

NEXT_GAME_CODE = f"coalesce(last_game_code + 1, {FIRST_GAME_CODE})"


def get_season_watermarks(headers: DataFrame) -> DataFrame:
    """Return each season's `last_game_code`. Codes compare numerically, so 1000 follows 999."""
    return headers.groupBy("season_code").agg(
        F.max(extract_game_code("game_id")).alias("last_game_code")
    )


def watermarks(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the watermark, next game code and pending game count per season in either input."""
    watermark_lookup = Lookup(get_season_watermarks(headers))
    landed_games = responses.groupBy(*GAME_KEY).agg(
        F.expr(f"bool_or(status_code != {STATUS_THROTTLED}) AS answered")
    )
    pending_flags = watermark_lookup.join(
        landed_games, ["season_code"], "left"
    ).selectExpr(
        "season_code", f"answered AND game_code >= {NEXT_GAME_CODE} AS waiting"
    )
    return (
        union_all([watermark_lookup.rows, pending_flags])
        .groupBy("season_code")
        .agg(
            F.expr("max(last_game_code) AS last_game_code"),
            F.expr("count_if(waiting) AS waiting_games"),
        )
        .selectExpr(
            "season_code",
            "last_game_code",
            f"{NEXT_GAME_CODE} AS next_game_code",
            "waiting_games",
        )
    )


def resolve_requests(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per request and season, with its start code, failure limit and run stamp.

    A null season list defaults to the competition's current season. Only a request's first
    season can resume mid-season: at the given code, or else after its last stored game.
    """
    current_season = F.concat(
        "competition", season_year_at("requested_at").cast("string")
    )
    seasons = F.coalesce(
        F.expr("array_distinct(array_compact(season_codes))"), F.array(current_season)
    )
    requested_seasons = requests.select(
        "*", F.posexplode(seasons).alias("index", "season_code")
    )
    start_code_sql = (
        f"if(index = 0, coalesce(game_code_start, {NEXT_GAME_CODE}), {FIRST_GAME_CODE})"
    )
    return (
        Lookup(get_season_watermarks(headers))
        .join(requested_seasons, ["season_code"], "left")
        .select(
            "request_id",
            "season_code",
            F.expr("index + 1 AS position"),
            F.expr(f"{start_code_sql} AS start_code"),
            F.expr(
                f"coalesce(failed_extractions_limit, {DEFAULT_FAILURE_LIMIT}) AS failure_limit"
            ),
            run_stamp(F.col("requested_at")).alias("run_stamp"),
        )
    )
