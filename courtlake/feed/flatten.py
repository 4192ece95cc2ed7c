"""Flatten parsed games (see `parse_games`) into the rows of each table, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from courtlake import schemas
from courtlake.feed.games import NOT_JSON, get_parsed_apis, get_stat_fields
from courtlake.schemas import GAME_KEY

_HEADER_COLUMNS = ("game_id", "round", "phase", "season_code")
# Check the ids first: `array_distinct` hashes strings but compares structs pairwise.
_DISTINCT_ENTRIES = """if(
    array_size(array_distinct(entries.player_id)) = array_size(entries),
    entries,
    array_distinct(entries))"""


def header_rows(games: DataFrame) -> DataFrame:
    """Return one silver row per valid Header. Overtime scores are null, as the feed omits them."""
    headers = games.filter("has_header").selectExpr(
        *_HEADER_COLUMNS,
        "date",
        "header.*",
        "concat(header.team_id_a, '-', header.team_id_b) AS game",
    )
    return _expand_stat_columns(headers, schemas.HEADER_FIELDS).to(
        schemas.HEADERS_SCHEMA
    )


def comparison_rows(games: DataFrame) -> DataFrame:
    """Return one silver row per Comparison that is an object and whose game has a valid Header."""
    valid_games = games.filter(
        "comparison_status IS NOT NULL AND comparison_failure IS NULL"
    )
    totals = valid_games.selectExpr(*_HEADER_COLUMNS, "comparison.figures")
    return _expand_stat_columns(totals, schemas.COMPARISON_FIELDS).to(
        schemas.COMPARISONS_SCHEMA
    )


def box_score_rows(
    games: DataFrame,
    *extra_columns: str,
    distinct: bool = False,
    whole_documents_only: bool = False,
) -> DataFrame:
    """Return one silver row per player entry of each Boxscore whose game has a valid Header.

    `distinct` deduplicates entries within a document. Entries before the first error are kept
    even though their document fails validation. `whole_documents_only` drops such documents so
    that partial games can't skew averages. `extra_columns` of `games` are appended to each row.
    """
    if whole_documents_only:
        games = games.filter("boxscore_failure IS NULL")
    # With a bare column, Spark would evaluate the entries twice: once just to check for emptiness.
    entries_sql = _DISTINCT_ENTRIES if distinct else "coalesce(entries, array())"
    player_rows = games.selectExpr(
        *_HEADER_COLUMNS, *extra_columns, "matchup AS game", f"inline({entries_sql})"
    )
    player_rows = player_rows.selectExpr(
        "*", "concat(game_id, '_', player_id) AS game_player_id"
    )
    output_schema = StructType(
        [*schemas.BOX_SCORES_SCHEMA, *(games.schema[name] for name in extra_columns)]
    )
    return _expand_stat_columns(player_rows, schemas.BOX_SCORE_FIELDS).to(output_schema)


def _expand_stat_columns(df: DataFrame, fields: Sequence[schemas.Field]) -> DataFrame:
    stat_names = (field.name for field in get_stat_fields(fields))
    return df.selectExpr(
        "*", *(f"get(figures, {i}) AS {name}" for i, name in enumerate(stat_names))
    )


def bronze_rows(games: DataFrame, api: str) -> DataFrame:
    """Return one API's documents that are valid JSON, even if they fail silver validation."""
    prefix = api.lower()
    is_json = f"{prefix}_status IS NOT NULL AND NOT {prefix}_failure <=> '{NOT_JSON}'"
    return games.filter(is_json).selectExpr(
        *GAME_KEY,
        f"'{api}' AS api",
        f"{prefix}_time AS ingestion_time",
        f"{prefix}_body AS raw_json",
    )


def get_failed_documents(games: DataFrame) -> DataFrame:
    """Return one row per failed document, with its status code and the first matching reason.

    `not_json`: the body is missing or isn't valid JSON. `no_header`: the game has no valid
    Header to supply round and phase. `bad_shape`: the JSON lacks the structure its table requires.
    """
    return get_document_validation_results(games).filter("reason IS NOT NULL")


def get_document_validation_results(games: DataFrame) -> DataFrame:
    """Return one row per document, with its status code and failure `reason` (null if valid)."""
    apis = get_parsed_apis(games)
    stack_args = ", ".join(
        f"'{api}', {api.lower()}_status, {api.lower()}_failure" for api in apis
    )
    return games.selectExpr(
        *GAME_KEY, f"stack({len(apis)}, {stack_args}) AS (api, status_code, reason)"
    ).filter("status_code IS NOT NULL")


def get_box_score_validation_results(games: DataFrame) -> DataFrame:
    """Return each Boxscore's validity and first error position, for games with a valid Header."""
    return games.filter("has_header AND boxscore_status IS NOT NULL").selectExpr(
        "game_id",
        "boxscore_failure IS NULL AS accepted",
        "CAST(zeroifnull(array_size(entries)) AS BIGINT) AS readable_rows",
        "fault_block",
        "fault_entry",
    )
