"""Parse, validate and cast each game's documents in a single pass.

The result is one row per game, from which bronze, silver, the failure records and the stop
conditions are all derived without another shuffle or parse. Malformed documents never fail a job.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.feed.documents import pivot_documents_by_game
from courtlake.functions import json_values as J
from courtlake.functions.dates import reorder_date_year_first
from courtlake.functions.ids import game_id
from courtlake.functions.phases import phase_code
from courtlake.schemas import (
    APIS,
    BIGINT,
    BOX_SCORE_FIELDS,
    BOXSCORE,
    COMPARISON,
    COMPARISON_FIELDS,
    GAME_KEY,
    HEADER,
    HEADER_FIELDS,
    STRING,
    Field,
)

NOT_JSON = "not_json"
NO_HEADER = "no_header"
BAD_SHAPE = "bad_shape"

BODY_COLUMNS = tuple(f"{api.lower()}_body" for api in APIS)

# The feed's sentinel value for the minutes of a player who did not play.
DID_NOT_PLAY = "DNP"

# Unicode whitespace, excluding four control characters that `str.isspace` also matches.
_WHITE_SPACE = "".join(
    rf"\u{code:04x}"
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

_Reader = Callable[[str], str]


def parse_games(
    responses: DataFrame, apis: Sequence[str] = APIS, *, with_values: bool = True
) -> DataFrame:
    """Return one row per game with a document: the `pivot_documents_by_game` columns, plus

    - `game_id`, and `has_header`: whether its Header is valid;
    - that Header's `round`, `date`, `phase` and `raw_phase`;
    - `header` and `comparison`: string fields under their silver names, and stats in `figures`;
    - `entries`: the same for the Boxscore's player entries before its first error, located at
      `fault_block` and `fault_entry`, and `matchup`, its two team names;
    - `<api>_failure`: the document's failure reason, or null.

    APIs not in `apis` are filtered out at the scan and get no columns. Validation-only jobs can
    pass `with_values=False` to skip the fields that don't affect validation.
    """
    if HEADER not in apis or not set(apis) <= set(APIS):
        raise ValueError(
            f"apis must be among {APIS} and include {HEADER}, not {tuple(apis)}"
        )
    return parse_documents(
        pivot_documents_by_game(responses, apis), apis, with_values=with_values
    )


def parse_documents(
    games: DataFrame, apis: Sequence[str], *, with_values: bool
) -> DataFrame:
    """Parse rows that already have the `pivot_documents_by_game` columns. See `parse_games`."""
    J.allow_duplicate_keys(games.sparkSession)
    games = _read_header(games, with_values)
    if COMPARISON in apis:
        games = _read_comparison(games, with_values)
    if BOXSCORE in apis:
        games = _read_boxscore(games, with_values)
    return games


def validate_documents(responses: DataFrame) -> DataFrame:
    """Validate each response independently of its game's Header, adding `failure` and `usable`.

    A usable document is valid and non-empty: a Boxscore needs an entry and a Comparison a
    non-null stat. Parsed values are appended as in `parse_games` to avoid reparsing.
    """
    J.allow_duplicate_keys(responses.sparkSession)
    wide_responses = responses.selectExpr(
        "*",
        *(f"if(api = '{api}', body, NULL) AS {api.lower()}_body" for api in APIS),
        *(
            f"if(api = '{api}', status_code, NULL) AS {api.lower()}_status"
            for api in APIS
        ),
    )
    validated = _read_header(wide_responses, with_values=True).withColumn(
        "has_header", F.lit(True)
    )
    validated = _read_boxscore(
        _read_comparison(validated, with_values=True), with_values=True
    )
    failure_sql = f"coalesce({', '.join(f'{api.lower()}_failure' for api in APIS)})"
    has_content = f"""
        CASE api
            WHEN '{BOXSCORE}' THEN array_size(entries) > 0
            WHEN '{COMPARISON}' THEN exists(comparison.figures, figure -> figure IS NOT NULL)
            ELSE true
        END"""
    is_usable = f"{failure_sql} IS NULL AND {has_content}"
    validation_columns = f"{failure_sql} AS failure", f"{is_usable} AS usable"
    value_columns = (
        "game_id",
        "round",
        "date",
        "phase",
        "header",
        "comparison",
        "entries",
        "matchup",
    )
    return validated.selectExpr(*responses.columns, *validation_columns, *value_columns)


def get_parsed_apis(games: DataFrame) -> list[str]:
    """Return the APIs whose documents `parse_games` parsed for these games."""
    columns = games.columns
    return [api for api in APIS if f"{api.lower()}_failure" in columns]


def get_stat_fields(fields: Sequence[Field]) -> list[Field]:
    """Return the fields stored in the `figures` array, in array order."""
    return [field for field in fields if field.key and field.type == BIGINT]


def _read_header(games: DataFrame, with_values: bool) -> DataFrame:
    """Parse the Header, which requires an integer Round, a three-part Date and a string Phase."""
    schema = J.object_type(["Round", "Date", "Phase", *_keys(HEADER_FIELDS)])
    header_sql = _record_struct_sql(
        "doc",
        HEADER_FIELDS if with_values else (),
        round=J.padded_int("doc.Round"),
        raw_date=J.only_text("doc.Date"),
        raw_phase=J.only_text("doc.Phase"),
    )
    is_valid = """(
        header.round IS NOT NULL AND header.raw_phase IS NOT NULL
        AND (header.raw_date RLIKE '/[^/]*/') IS TRUE)"""
    return _with_parsed_document(games, "header", schema, header_sql).withColumns(
        {
            "game_id": game_id(*GAME_KEY),
            "has_header": F.expr(is_valid),
            "round": F.col("header.round"),
            "date": reorder_date_year_first("header.raw_date"),
            "raw_phase": F.col("header.raw_phase"),
            "phase": phase_code("header.raw_phase"),
            "header_failure": F.expr(
                _failure("header", f"NOT {is_valid}", is_orphan="false")
            ),
            "header": F.col("header").dropFields("round"),
        }
    )


def _read_comparison(games: DataFrame, with_values: bool) -> DataFrame:
    """Parse the Comparison, which only has to be a JSON object."""
    schema = J.object_type(_keys(COMPARISON_FIELDS))
    totals_sql = _record_struct_sql(
        "doc", COMPARISON_FIELDS if with_values else (), is_object="doc IS NOT NULL"
    )
    return _with_parsed_document(games, "comparison", schema, totals_sql).selectExpr(
        "*",
        f"{_failure('comparison', 'NOT comparison.is_object')} AS comparison_failure",
    )


def _read_boxscore(games: DataFrame, with_values: bool) -> DataFrame:
    """Parse the Boxscore's team blocks and player entries in order, up to the first error."""
    schema = f"struct<{_boxscore_schema(J.object_type(_keys(BOX_SCORE_FIELDS)))}>"
    boxscore_sql = J.read_document(
        "boxscore_body",
        schema,
        _boxscore_sql(_player_entry_sql(with_values)),
        _typed_boxscore(with_values),
    )
    failure_sql = _failure(
        "boxscore", "boxscore.blocks IS NULL OR fault_block IS NOT NULL"
    )
    return (
        _truncate_at_first_error(games.selectExpr("*", f"{boxscore_sql} AS boxscore"))
        .selectExpr("*", "boxscore.matchup", f"{failure_sql} AS boxscore_failure")
        .drop("boxscore")
    )


def _boxscore_schema(entry_type: str) -> str:
    return f"""
        ByQuarter: array<struct<Team: variant>>,
        Stats: array<struct<Team: variant, PlayersStats: array<{entry_type}>>>"""


def _boxscore_sql(entry_sql: str) -> str:
    """Build the struct. Invalid blocks are null, as is `blocks` if the top level is invalid."""
    home, away = (f"get(doc.ByQuarter, {position}).Team" for position in (0, 1))
    return f"""struct(
        concat({J.text(home)}, '-', {J.text(away)}) AS matchup,
        CASE WHEN has_header AND {home} IS NOT NULL AND {away} IS NOT NULL
            THEN transform(doc.Stats, block ->
                CASE WHEN block.Team IS NOT NULL AND array_size(block.PlayersStats) > 0
                    THEN transform(block.PlayersStats, entry -> {entry_sql})
                END)
        END AS blocks)"""


def _typed_boxscore(with_values: bool) -> str:
    """Build the fast path: null unless entries have all keys, each null or of the expected type."""
    keys = _keys(BOX_SCORE_FIELDS)
    string_keys = _keys([field for field in BOX_SCORE_FIELDS if field.type == STRING])
    fields_ddl = ", ".join(
        f"{key}: {'string' if key in string_keys else 'bigint'}" for key in keys
    )

    def all_entries_match(document: str, conditions: Iterable[str]) -> str:
        block_predicate = (
            f"forall(block.PlayersStats, entry -> {' AND '.join(conditions)})"
        )
        return f"forall({document}.Stats, block -> {block_predicate})"

    canonical_checks = (
        J.is_canonical_text(f"entry.{key}") for key in string_keys if key != "Player_ID"
    )
    has_safe_strings = all_entries_match(
        "doc", [J.is_unambiguous_string("entry.Player_ID"), *canonical_checks]
    )
    has_no_nulls = all_entries_match(
        "doc", (f"entry.{key} IS NOT NULL" for key in keys)
    )
    # Reparse only documents with nulls, to distinguish explicit nulls from missing keys.
    has_all_keys = all_entries_match(
        J.read_typed("boxscore_body", _boxscore_schema("map<string, string>")),
        [f"array_size(array_except(array{tuple(keys)}, map_keys(entry))) = 0"],
    )
    boxscore_sql = _boxscore_sql(_typed_entry_sql(with_values))
    return J.let(
        "doc",
        J.read_typed("boxscore_body", _boxscore_schema(f"struct<{fields_ddl}>")),
        f"if({has_safe_strings} AND ({has_no_nulls} OR {has_all_keys}), {boxscore_sql}, NULL)",
    )


def _typed_entry_sql(with_values: bool) -> str:
    """Build the same struct as `_player_entry_sql` from an already typed `entry`."""
    field_exprs = _entry_field_exprs(
        with_values, only_text=str, text=str, flag="double({})".format
    )
    if with_values:
        stat_exprs = (
            f"entry.{field.key}" for field in get_stat_fields(BOX_SCORE_FIELDS)
        )
        field_exprs["figures"] = f"array({', '.join(stat_exprs)})"
    return _record_struct_sql("entry", (), **field_exprs)


def _player_entry_sql(with_values: bool) -> str:
    """Build the struct for `entry`, null if a key is missing. Invalid ids and flags become null."""
    field_exprs = _entry_field_exprs(with_values, J.only_text, J.text, J.flag)
    has_all_keys = " AND ".join(
        f"entry.{key} IS NOT NULL" for key in _keys(BOX_SCORE_FIELDS)
    )
    struct_sql = _record_struct_sql(
        "entry", BOX_SCORE_FIELDS if with_values else (), **field_exprs
    )
    return f"if({has_all_keys}, {struct_sql}, NULL)"


def _entry_field_exprs(
    with_values: bool, only_text: _Reader, text: _Reader, flag: _Reader
) -> dict[str, str]:
    """Return SQL for the id, flag and string fields of `entry`, using the given readers."""
    field_exprs = {
        "player_id": only_text("entry.Player_ID"),
        "is_starter": flag("entry.IsStarter"),
        "is_playing": flag("entry.IsPlaying"),
    }
    if with_values:
        field_exprs["player_id"] = (
            f"btrim({field_exprs['player_id']}, '{_WHITE_SPACE}')"
        )
        field_exprs["minutes"] = f"nullif({text('entry.Minutes')}, '{DID_NOT_PLAY}')"
        for field in BOX_SCORE_FIELDS:
            if field.key and field.type == STRING:
                field_exprs.setdefault(field.name, text(f"entry.{field.key}"))
    return field_exprs


def _truncate_at_first_error(games: DataFrame) -> DataFrame:
    """Add the first error's 1-based `fault_block` and `fault_entry`, and the preceding `entries`."""
    is_invalid = "entry.player_id IS NULL OR entry.is_starter IS NULL OR entry.is_playing IS NULL"
    # Per block: the first invalid entry's position, 0 if none, or null if the block is invalid.
    error_positions_sql = f"""transform(
        boxscore.blocks, block -> array_position(transform(block, entry -> {is_invalid}), true))"""
    first_error_sql = f"""array_min(transform(
        {error_positions_sql}, (place, i) -> if(place = 0, NULL, (i + 1 AS block, int(place) AS entry))))"""
    entries_sql = """flatten(transform(boxscore.blocks, (block, i) -> CASE
        WHEN fault IS NULL OR i + 1 < fault.block THEN block
        WHEN i + 1 = fault.block AND block IS NOT NULL THEN slice(block, 1, fault.entry - 1)
        ELSE array()
    END))"""
    return (
        games.selectExpr("*", f"{first_error_sql} AS fault")
        .selectExpr(
            "*",
            "fault.block AS fault_block",
            "fault.entry AS fault_entry",
            f"{entries_sql} AS entries",
        )
        .drop("fault")
    )


def _with_parsed_document(
    games: DataFrame, name: str, schema: str, result_sql: str
) -> DataFrame:
    return games.selectExpr(
        "*", f"{J.read_document(f'{name}_body', schema, result_sql)} AS {name}"
    )


def _failure(name: str, is_invalid: str, is_orphan: str = "NOT has_header") -> str:
    return f"""
        CASE
            WHEN {name}_status IS NULL THEN NULL
            WHEN {name} IS NULL THEN '{NOT_JSON}'
            WHEN {is_orphan} THEN '{NO_HEADER}'
            WHEN {is_invalid} THEN '{BAD_SHAPE}'
        END"""


def _keys(fields: Sequence[Field]) -> list[str]:
    return [field.key for field in fields if field.key]


def _record_struct_sql(source: str, fields: Sequence[Field], **overrides: str) -> str:
    """Build a struct of `overrides` plus the strings and `figures` of `fields` in `source`."""
    field_exprs = dict(overrides)
    for field in fields:
        if field.key and field.type == STRING:
            field_exprs.setdefault(field.name, J.text(f"{source}.{field.key}"))
    if fields:
        field_exprs["figures"] = J.whole_numbers(
            f"{source}.{f.key}" for f in get_stat_fields(fields)
        )
    return (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())})"
    )
