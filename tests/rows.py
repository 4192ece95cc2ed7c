"""Builders for small test inputs. All teams, people and documents are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from courtlake import schemas

SEASON = "L2025"
ABSENT = object()

SNAPSHOT_SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "raw_documents": schemas.BRONZE_SCHEMA,
    "game_headers": schemas.HEADERS_SCHEMA,
    "box_scores": schemas.BOX_SCORES_SCHEMA,
    "box_score_batch": schemas.BOX_SCORES_SCHEMA,
    "game_comparisons": schemas.COMPARISONS_SCHEMA,
    "prior_player_stats": schemas.PLAYER_STATS_SCHEMA,
    "ingest_requests": schemas.REQUESTS_SCHEMA,
}


def _apply_overrides(defaults, changes):
    return {
        key: value for key, value in (defaults | changes).items() if value is not ABSENT
    }


def header_doc(**changes):
    """Build a valid Header document. Keys set to `ABSENT` are omitted."""
    required = {"Round": 1, "Date": "05/10/2025", "Phase": "REGULAR SEASON"}
    return _apply_overrides(
        required | {"CodeTeamA": "OWL", "CodeTeamB": "ELK"}, changes
    )


def entry(player_id="P1", **changes):
    """Build a valid player entry for a Boxscore document."""
    player_fields = {
        "Player_ID": player_id,
        "Team": "OWL",
        "Dorsal": "7",
        "Player": "DOE, SAM",
    }
    lineup_fields = {"IsStarter": 1, "IsPlaying": 1, "Minutes": "20:00"}
    return _apply_overrides(
        player_fields
        | lineup_fields
        | {field.key: 0 for field in schemas.COUNT_FIELDS},
        changes,
    )


def boxscore_doc(*blocks, **changes):
    """Build a Boxscore document. Entry lists become valid team blocks; other values are used as is."""
    stats = [
        {"Team": "T", "PlayersStats": b} if isinstance(b, list) else b for b in blocks
    ]
    return _apply_overrides(
        {"ByQuarter": [{"Team": "Owls"}, {"Team": "Elks"}], "Stats": stats}, changes
    )


def response(code, api, body, season=SEASON, status=200, day=1, attempt=1):
    """Build an API response row, serializing `body` as JSON unless it is a string or None."""
    return {
        "season_code": season,
        "game_code": code,
        "api": api,
        "attempt": attempt,
        "status_code": status,
        "ingestion_time": f"202601{day:02}_120000",
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def played_game_responses(code, phase="REGULAR SEASON", points=2, **response_kwargs):
    """Build the three valid responses for a two-player game where the first player scores `points`."""
    boxscore = boxscore_doc([entry("P1", Points=points)], [entry("P2", Team="ELK")])
    return [
        response(code, "Header", header_doc(Phase=phase), **response_kwargs),
        response(code, "Boxscore", boxscore, **response_kwargs),
        response(code, "Comparison", {"maxA": 8}, **response_kwargs),
    ]


def unplayed_game_responses(code, **response_kwargs):
    """Build the three empty responses the feed returns for a code with no game."""
    return [response(code, api, "", **response_kwargs) for api in schemas.APIS]


def game_keys(code, season=SEASON):
    """Return the column values shared by a game's silver rows, using the game code as the round."""
    game_id = f"{season}_{code:03}"
    return {
        "game_id": game_id,
        "round": code,
        "phase": "REGULARSEASON",
        "season_code": season,
    }


def line(code, player_id, season=SEASON, **changes):
    """Build a silver box-score row with all counts defaulting to 0."""
    keys = game_keys(code, season) | {"player_id": player_id, "team_id": "OWL"}
    keys["game_player_id"] = f"{keys['game_id']}_{player_id}"
    lineup_fields = {"is_starter": 1.0, "is_playing": 1.0, "minutes": "20:00"}
    return keys | lineup_fields | dict.fromkeys(schemas.COUNT_COLUMNS, 0) | changes


def result(code, home, away, score_a, score_b, season=SEASON, **changes):
    """Build a silver header row."""
    team_fields = {
        "team_id_a": home,
        "team_id_b": away,
        "score_a": score_a,
        "score_b": score_b,
    }
    return game_keys(code, season) | {"date": "2025-10-05"} | team_fields | changes


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_file(path, rows, schema):
    """Write dicts to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_snapshot(folder, **tables):
    """Write a snapshot directory. Omitted tables are written with no rows."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        write_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    selected = df.selectExpr(*columns)
    selected = sorted(
        selected.collect(), key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in selected]
