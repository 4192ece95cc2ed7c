"""Read-only queries over the feed responses in a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.feed import flatten, seasons
from courtlake.feed.documents import get_latest_documents
from courtlake.feed.games import parse_games
from courtlake.feed.watermarks import resolve_requests, watermarks
from courtlake.schemas import BOXSCORE, COMPARISON, HEADER
from courtlake.sources.snapshot import Snapshot


def latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest non-throttled response for each game and API."""
    return get_latest_documents(Snapshot(spark, folder).responses)


def flatten_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver game row of every valid Header."""
    return flatten.header_rows(parse_games(Snapshot(spark, folder).responses, [HEADER]))


def flatten_box_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver player rows of every Boxscore, with round and phase from its Header."""
    games = parse_games(Snapshot(spark, folder).responses, [HEADER, BOXSCORE])
    return flatten.box_score_rows(games)


def flatten_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver team totals of every Comparison, with round and phase from its Header."""
    games = parse_games(Snapshot(spark, folder).responses, [HEADER, COMPARISON])
    return flatten.comparison_rows(games)


def season_stop_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return where each season's load stops: at Final Four game four or past the failure limit."""
    outcomes = seasons.get_full_season_outcomes(Snapshot(spark, folder).responses)
    return seasons.summarize_seasons(outcomes).select(
        "season_code",
        "last_game_code",
        "stop_reason",
        "games_loaded",
        "final_four_games",
        "failed_documents",
        "games_cut",
    )


def phase_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw phase with its normalized forms and competition stage."""
    games = parse_games(Snapshot(spark, folder).responses, [HEADER], with_values=False)
    return seasons.summarize_phase_variants(games)


def unknown_phase_games(spark: SparkSession, folder: str) -> DataFrame:
    """List the games whose phase matches no competition stage, grouped by season and label."""
    games = parse_games(Snapshot(spark, folder).responses, [HEADER], with_values=False)
    return seasons.unknown_phases(seasons.get_game_outcomes(games))


def season_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's last stored game code, next game code and pending game count."""
    snapshot = Snapshot(spark, folder)
    return watermarks(snapshot.headers_if_any, snapshot.responses)


def plan_ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each request into its seasons, start codes, failure limits and run stamps."""
    snapshot = Snapshot(spark, folder)
    return resolve_requests(snapshot.requests, snapshot.headers_if_any)
