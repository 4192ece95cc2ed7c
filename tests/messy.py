"""Generate a small, dirty snapshot that satisfies only the tables' declared constraints.

Keys may be duplicated with conflicting values, and any optional value may be null or invalid.
All data, including the malformed documents, is synthetic.
"""

import json
import random
from datetime import datetime

from courtlake import schemas
from tests import rows
from tests.rows import ABSENT

SEASONS = ["L2025", "M2025", "L2024", "L2023", "l2025", "X_2025", "25", ""]
PLAYERS = ["P1", "P2", "P3", "P4", "p1", "É", "\U0001f3c0", "Ａ", ""]
TEAMS = ["OWL", "ELK", "owl", "ÅL", ""]
NAMES = ["DOE, SAM", "Doe, Sam", "ROÉ, KIM", "ROÉ, KIM", " ", ""]
PHASES = [
    "FINAL FOUR",
    "final  four",
    "Top 16",
    "Last 32",
    "Finals",
    "Cup A",
    " Reg",
    "",
]
LOOSELY_TYPED_VALUES = [
    ABSENT,
    None,
    "12",
    12.0,
    12.5,
    -3,
    "",
    "n/a",
    True,
    10**20,
    [1],
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "7",
    '{"Message": "Not found"}',
    "<html>",
    '{"Round": 1',
]


def generate_messy_tables(seed):
    """Generate rows for every snapshot table, keyed by table name."""
    rng = random.Random(seed)
    codes = [*range(1, 9), 999, 1000, 40_000]
    stored_games = [
        (season, code) for season in [*SEASONS[:-1], "Q2025"] for code in codes[:-3]
    ]
    box_scores = _with_duplicates(
        rng, [row for game in stored_games for row in _lines(rng, *game)]
    )
    responses = [
        response
        for season in [*SEASONS[:3], *SEASONS[4:]]
        for code in [-1, 0, *codes, *range(9, 30)]
        for response in _random_responses(rng, season, code)
    ]
    documents = {
        (row["season_code"], row["game_code"], row["api"]): row
        | {"raw_json": row["body"]}
        for row in responses
        if row["game_code"] < 12 and (row["body"] or "").endswith(("}", "]"))
    }
    new_box_scores = [row for code in (7, 8, 9) for row in _lines(rng, "L2025", code)]
    return {
        "api_responses": responses + rng.sample(responses, 40),
        "raw_documents": documents.values(),
        "game_headers": _with_duplicates(
            rng, [_random_header(rng, *game) for game in stored_games]
        ),
        "box_scores": box_scores,
        "box_score_batch": _with_duplicates(
            rng, rng.sample(box_scores, 30) + new_box_scores
        ),
        "game_comparisons": _with_duplicates(
            rng, [_random_comparison(rng, *game) for game in stored_games]
        ),
        "prior_player_stats": [
            {
                "player_id": player,
                "season_code": season,
                "points_average": _usual_or_edge_case(rng, 1.0),
            }
            for player in PLAYERS[2:]
            for season in ["L2020", *SEASONS[:2]]
        ],
        "ingest_requests": [
            _random_request(rng, request_id) for request_id in range(14)
        ],
    }


def _usual_or_edge_case(rng, default, *edge_cases):
    return default if rng.random() < 0.9 else rng.choice(edge_cases or [None])


def _with_duplicates(rng, records):
    duplicates = rng.choices(records, k=len(records) // 8)
    conflicts = [
        row | {"round": row["round"] + 1}
        for row in rng.sample(records, len(records) // 12)
    ]
    return rng.sample(
        records + duplicates + conflicts, len(records + duplicates + conflicts)
    )


def _keys(rng, season, code):
    keys = rows.game_keys(code, season)
    return {
        "game_id": _usual_or_edge_case(
            rng, keys["game_id"], f"{season}_{code}R", "L2025_001", "none"
        ),
        "season_code": _usual_or_edge_case(rng, season, season, "L2024"),
        "round": _usual_or_edge_case(rng, code, 0, -1, 3),
        "phase": _usual_or_edge_case(
            rng, keys["phase"], "PLAYOFFS", "regularseason", ""
        ),
    }


def _lines(rng, season, code):
    keys = _keys(rng, season, code)
    for index, player in enumerate(PLAYERS):
        counts = {name: rng.randrange(13) for name in schemas.COUNT_COLUMNS}
        counts[rng.choice(schemas.COUNT_COLUMNS)] = rng.choice([None, -2, 10**9, 0, 1])
        yield rows.line(code, player, season, **keys, **counts) | {
            "team_id": _usual_or_edge_case(
                rng, TEAMS[index % 2], TEAMS[0], TEAMS[1], "", None
            ),
            "player": _usual_or_edge_case(rng, rng.choice(NAMES)),
            "dorsal": _usual_or_edge_case(rng, str(index), "", None),
            "is_playing": _usual_or_edge_case(rng, 1.0, 0.0, 2.0),
            "is_starter": rng.choice([1.0, 0.0, 0.5]),
            "minutes": _usual_or_edge_case(
                rng, "21:07", "0:00", "5:7", "dnp", "17", "10:60", "9:00\n", None
            ),
        }


def _random_header(rng, season, code):
    numeric_columns = [
        field.name for field in schemas.HEADER_FIELDS if field.type == schemas.BIGINT
    ]
    dates = [
        "2025-2-30",
        "25-10-05",
        "2024-8-31",
        "2025-9-1",
        " 2025-10-05",
        "1899-10-05",
        "",
    ]
    return {
        **{name: rng.randrange(15, 18) for name in numeric_columns},
        rng.choice(numeric_columns): None,
        **_keys(rng, season, _usual_or_edge_case(rng, code, 11, 999)),
        **{
            f"referee_{n}": _usual_or_edge_case(
                rng, rng.choice(NAMES), " DOE, SAM ", None
            )
            for n in "123"
        },
        **{
            f"score_{side}": _usual_or_edge_case(rng, rng.randrange(62, 70))
            for side in schemas.SIDES
        },
        "team_id_a": _usual_or_edge_case(rng, TEAMS[code % 2], *TEAMS, None),
        "team_id_b": _usual_or_edge_case(rng, TEAMS[1 - code % 2], *TEAMS, None),
        "date": _usual_or_edge_case(rng, "2025-10-05", *dates),
        "game_time": _usual_or_edge_case(
            rng, "40:00", "45:00", "47:30", "20:00", "", None
        ),
    }


def _random_comparison(rng, season, code):
    stats = {
        f.name: _usual_or_edge_case(rng, rng.randrange(-1, 20))
        for f in schemas.COMPARISON_FIELDS
    }
    return stats | _keys(rng, season, code)


def _random_responses(rng, season, code):
    for api in [*schemas.APIS, _usual_or_edge_case(rng, "Header", "header", "Points")]:
        if rng.random() < 0.95:
            body = _usual_or_edge_case(
                rng, json.dumps(_random_document(rng, api)), *MALFORMED_BODIES
            )
            status = _usual_or_edge_case(rng, 200, 429, 429, 404, 500)
            # Use a random attempt number to avoid key collisions between distinct responses.
            attempt = rng.randrange(10**9)
            day = rng.randrange(1, 4)
            yield rows.response(code, api, body, season, status, day, attempt)


def _random_document(rng, api):
    if api == "Boxscore":
        blocks = [
            [_random_entry(rng) for _ in range(3)]
            for _ in range(_usual_or_edge_case(rng, 2, 0, 3))
        ]
        blocks = [
            _usual_or_edge_case(rng, block, [], {"PlayersStats": block}, "x", None)
            for block in blocks
        ]
        teams = _usual_or_edge_case(
            rng, [{"Team": "A"}, {"Team": "B"}], [{"Team": "A"}], [{"Team": None}] * 2
        )
        return rows.boxscore_doc(*blocks, ByQuarter=teams)
    if api == "Comparison":
        return rows.header_doc(
            maxA=rng.choice(LOOSELY_TYPED_VALUES), MaxB=3, PointsBenchA=20
        )
    return rows.header_doc(
        Round=_usual_or_edge_case(
            rng, 3, "05", " 7 ", 2.0, 2.5, "x", None, 2**31, ABSENT
        ),
        Date=_usual_or_edge_case(
            rng, "5/1/2026", "31/02/2026", "//", "1/2/3/4", "2026-01-05", 5, ABSENT
        ),
        Phase=rng.choice(
            ["REGULAR SEASON", "REGULAR SEASON", rng.choice([*PHASES, None])]
        ),
        ScoreA=rng.choice(LOOSELY_TYPED_VALUES),
        CodeTeamB=_usual_or_edge_case(rng, "ELK", None, 7, ABSENT),
    )


def _random_entry(rng):
    player_id = _usual_or_edge_case(rng, rng.choice(PLAYERS), "\tP1  ", "  ", 7, None)
    key = rng.choice(["Points", "Steals", "IsStarter", "IsPlaying"])
    return rows.entry(
        player_id, **{key: _usual_or_edge_case(rng, 1, *LOOSELY_TYPED_VALUES)}
    )


def _random_request(rng, request_id):
    timestamps = [datetime(2025, 8, 31, 23, 59, 59, 999), datetime(2026, 3, 29, 2, 30)]
    return {
        "request_id": request_id,
        "competition": rng.choice(["L", "M", "Z"]),
        "requested_at": rng.choice(timestamps),
        "season_codes": rng.choice(
            [None, [], rng.choices([*SEASONS, None, "Z1"], k=3)]
        ),
        "game_code_start": rng.choice([None, 0, 5, 10**6]),
        "failed_extractions_limit": rng.choice([None, 0, 4]),
    }
