"""Determine where each season's load stops and summarize what it loaded.

Games are processed in game code order. A season is complete after its fourth Final Four game.
Loading also stops after the game at which its failed document count exceeds a limit, because
the feed returns empty bodies for codes past the end of a season.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.feed.games import get_parsed_apis, parse_games
from courtlake.functions import phases
from courtlake.functions.dates import competition
from courtlake.operators.lookup import Lookup
from courtlake.operators.windows import with_preceding_aggregates, total
from courtlake.runtime import checkpoint
from courtlake.schemas import GAME_KEY

FIRST_GAME_CODE = 1
FINAL_FOUR_GAMES = 4
DEFAULT_FAILURE_LIMIT = 50
CODES_PER_BLOCK = 16_384


def code_block() -> Column:
    """Group consecutive game codes into blocks, to split a large season across tasks."""
    return F.expr(f"game_code DIV {CODES_PER_BLOCK}")


def get_game_outcomes(games: DataFrame) -> DataFrame:
    """Return each game's `failures` count, plus phase `label` and `bucket` for valid Headers."""
    failure_count_sql = " + ".join(
        f"int({api.lower()}_failure IS NOT NULL)" for api in get_parsed_apis(games)
    )
    label = F.col("label")
    return games.select(
        *GAME_KEY,
        F.expr(f"{failure_count_sql} AS failures"),
        F.when(F.col("has_header"), phases.phase_label("raw_phase")).alias("label"),
    ).withColumn("bucket", F.when(label.isNotNull(), phases.phase_bucket(label)))


def find_stop_points(outcomes: DataFrame) -> Lookup:
    """Find the `stop_code` of each season that meets a stop condition.

    Running totals use only the games that affect them and are computed per block, so no task
    processes a whole season. `outcomes` must have a `failure_limit` column and is read twice.
    """
    contributing_games = outcomes.withColumn(
        "final_fours", F.expr(f"int(bucket <=> '{phases.FINAL_FOUR}')")
    ).filter("final_fours > 0 OR failures > 0 OR failure_limit < 0")
    running_totals = with_preceding_aggregates(
        contributing_games,
        ["season_code"],
        code_block(),
        "game_code",
        earlier_final_fours=total("final_fours"),
        earlier_failures=total("failures"),
    )
    stop_candidates = running_totals.filter(f"""
        earlier_final_fours + final_fours >= {FINAL_FOUR_GAMES}
        OR earlier_failures + failures > failure_limit""")
    return Lookup(
        stop_candidates.groupBy("season_code").agg(
            F.expr("min(game_code) AS stop_code")
        )
    )


def mark_loaded(games: DataFrame, stop_points: Lookup) -> DataFrame:
    """Add a `loaded` flag that is true unless the game comes after its season's stop point."""
    return (
        stop_points.join(games, ["season_code"], "left")
        .withColumn("loaded", F.expr("stop_code IS NULL OR game_code <= stop_code"))
        .drop("stop_code")
    )


def get_full_season_outcomes(
    responses: DataFrame, failure_limit: int = DEFAULT_FAILURE_LIMIT
) -> DataFrame:
    """Return each game's outcome and `loaded` flag for a full load from the first game code."""
    games = parse_games(
        responses.filter(F.col("game_code") >= FIRST_GAME_CODE), with_values=False
    )
    outcomes = checkpoint(get_game_outcomes(games)).withColumns(
        {
            "start_code": F.lit(FIRST_GAME_CODE).cast("bigint"),
            "failure_limit": F.lit(failure_limit),
        }
    )
    return mark_loaded(outcomes, find_stop_points(outcomes))


def summarize_seasons(flagged_outcomes: DataFrame) -> DataFrame:
    """Summarize `mark_loaded` outcomes per season: stop point, stop reason and games by stage."""
    stage_counts = [
        F.expr(f"count_if(loaded AND bucket = '{bucket}') AS {bucket}_games")
        for bucket in phases.BUCKETS
    ]
    stop_reason_sql = f"""
        CASE
            WHEN {phases.FINAL_FOUR}_games >= {FINAL_FOUR_GAMES} THEN 'final_four'
            WHEN failed_documents > failure_limit THEN 'failure_limit'
            ELSE 'end_of_input'
        END"""
    return (
        flagged_outcomes.groupBy("season_code", "start_code", "failure_limit")
        .agg(
            F.expr("max(game_code) FILTER (WHERE loaded) AS last_game_code"),
            F.expr("count_if(loaded) AS games_loaded"),
            F.expr("count_if(NOT loaded) AS games_cut"),
            F.expr("sum(failures) FILTER (WHERE loaded) AS failed_documents"),
            F.expr("count_if(loaded AND bucket IS NOT NULL) AS total_games"),
            *stage_counts,
        )
        .withColumn("stop_reason", F.expr(stop_reason_sql))
    )


def unknown_phases(outcomes: DataFrame) -> DataFrame:
    """Return the `games` count and `game_codes` per season and unrecognized phase label.

    Codes are sorted and joined per block, so the final aggregation only concatenates strings.
    """
    blocks = (
        outcomes.filter(F.col("bucket") == phases.UNKNOWN)
        .groupBy("season_code", "label", code_block().alias("block"))
        .agg(
            F.expr("count(*) AS games"),
            F.expr("array_join(sort_array(collect_list(game_code)), ',') AS codes"),
        )
    )
    return blocks.groupBy("season_code", "label").agg(
        F.expr("sum(games) AS games"),
        F.expr(
            "array_join(sort_array(collect_list((block, codes))).codes, ',') AS game_codes"
        ),
    )


RUN_COUNTERS = (
    "total_games",
    *(f"{bucket}_games" for bucket in phases.BUCKETS),
    "failed_extractions",
    "failed_extractions_limit",
    "game_code_start",
    "game_code_counter",
)


def build_run_records(flagged_outcomes: DataFrame, run_stamp: str) -> DataFrame:
    """Build one run record per season, with its counters and its games of unknown phases."""
    unknown_by_season = (
        unknown_phases(flagged_outcomes.filter("loaded"))
        .groupBy("season_code")
        .agg(
            F.expr(
                "sort_array(collect_list((label, games, game_codes))) AS unknown_phases"
            )
        )
    )
    counters = summarize_seasons(flagged_outcomes).withColumnsRenamed(
        {
            "failed_documents": "failed_extractions",
            "failure_limit": "failed_extractions_limit",
            "start_code": "game_code_start",
            "last_game_code": "game_code_counter",
        }
    )
    return counters.join(unknown_by_season, "season_code", "left").select(
        "season_code",
        competition("season_code").alias("competition"),
        F.lit(run_stamp).alias("run_stamp"),
        *RUN_COUNTERS,
        "stop_reason",
        F.expr("coalesce(unknown_phases, array()) AS unknown_phases"),
    )


def summarize_phase_variants(games: DataFrame) -> DataFrame:
    """Return each raw phase in valid Headers with its normalized forms, stage and game count."""
    return (
        games.filter("has_header")
        .groupBy("raw_phase")
        .agg(F.expr("count(*) AS games"))
        .withColumn("label", phases.phase_label("raw_phase"))
        .select(
            "raw_phase",
            "label",
            F.upper("label").alias("phase"),
            phases.phase_bucket(F.col("label")).alias("bucket"),
            "games",
        )
    )
