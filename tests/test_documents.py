"""Tests for parsing responses into silver rows and failure records. Malformed bodies are synthetic."""

import pytest

from courtlake import schemas
from courtlake.feed import flatten
from courtlake.feed.documents import get_latest_documents
from courtlake.feed.games import parse_games
from tests.rows import ABSENT, boxscore_doc, entry, frame, header_doc, response, values


def parse(spark, *responses, **options):
    return parse_games(frame(spark, responses, schemas.RESPONSES_SCHEMA), **options)


def parse_with_headers(spark, api, bodies, **options):
    """Parse one game per body, each with a valid Header. Game codes start at 0."""
    headers = [response(code, "Header", header_doc()) for code in range(len(bodies))]
    documents = [response(code, api, body) for code, body in enumerate(bodies)]
    return parse(spark, *headers, *documents, **options)


def test_latest_response_is_selected_even_if_invalid(spark):
    responses = [
        response(1, "Header", "older run", attempt=9),
        response(1, "Header", "first attempt", day=2),
        *[response(1, "Header", None, day=2, attempt=2, status=500)] * 2,
        response(1, "Header", "throttled", day=3, status=429),
        response(1, "Boxscore", "throttled", status=429),
        response(1, "header", "another api"),
    ]
    documents = get_latest_documents(frame(spark, responses, schemas.RESPONSES_SCHEMA))
    assert values(documents, "api", "status_code", "body") == [("Header", 500, None)]


def test_header_is_flattened_to_game_row(spark):
    numeric_fields = {
        "ScoreA": "81",
        "scoreB": 3,
        "FoultsA": 19.0,
        "ScoreQuarter4B": 22,
    }
    string_fields = {"Capacity": 9000, "Stadium": " Hall ", "CoachA": None}
    document = header_doc(
        Round=" 07",
        Date="5/1/2026",
        Phase="top 16 a",
        **numeric_fields,
        **string_fields
    )
    (row,) = flatten.header_rows(
        parse(spark, response(1234, "Header", document))
    ).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "game_id": "L2025_1234",
        "game": "OWL-ELK",
        "date": "2026-1-5",
        "round": 7,
        "phase": "TOP16",
        "season_code": "L2025",
        "score_a": 81,
        "team_id_a": "OWL",
        "team_id_b": "ELK",
        "stadium": " Hall ",
        "capacity": "9000",
        "fouls_a": 19,
        "score_quarter_4_b": 22,
    }


def test_player_entry_is_flattened_to_box_score_row(spark):
    counts = {field.key: index for index, field in enumerate(schemas.COUNT_FIELDS)}
    players = [
        entry(
            "\t P 1 \n",
            IsStarter=True,
            IsPlaying="0",
            Minutes="DNP",
            Dorsal=4,
            **counts
        ),
        entry("", Minutes="dnp", Dorsal=None, **counts),
    ]
    box_scores = flatten.box_score_rows(
        parse_with_headers(spark, "Boxscore", [boxscore_doc(players)])
    )
    columns = [
        "game_player_id",
        "game",
        "is_starter",
        "is_playing",
        "minutes",
        "dorsal",
    ]
    assert values(box_scores, *columns) == [
        ("L2025_000_", "Owls-Elks", 1.0, 1.0, "dnp", None),
        ("L2025_000_P 1", "Owls-Elks", 1.0, 0.0, None, "4"),
    ]
    assert values(box_scores, *schemas.COUNT_COLUMNS) == [tuple(counts.values())] * 2


def test_empty_input_preserves_schemas(spark):
    games = parse(spark)
    assert flatten.header_rows(games).schema.toNullable() == schemas.HEADERS_SCHEMA
    assert (
        flatten.box_score_rows(games).schema.toNullable() == schemas.BOX_SCORES_SCHEMA
    )
    assert (
        flatten.comparison_rows(games).schema.toNullable() == schemas.COMPARISONS_SCHEMA
    )


@pytest.mark.parametrize("with_values", [True, False])
def test_box_score_parsing_stops_at_first_error(spark, with_values):
    valid_entries = [entry("A"), entry("B")]
    cases = [
        (boxscore_doc(valid_entries, valid_entries), (True, 4, None, None)),
        (boxscore_doc(), (True, 0, None, None)),
        (boxscore_doc([entry(Points=None, Team=None)]), (True, 1, None, None)),
        (
            boxscore_doc(valid_entries, [entry("C"), entry(Points=ABSENT), entry("D")]),
            (False, 3, 2, 2),
        ),
        (boxscore_doc([entry(7)], valid_entries), (False, 0, 1, 1)),
        (boxscore_doc([*valid_entries, entry(IsPlaying="x")], []), (False, 2, 1, 3)),
        (boxscore_doc([entry(), "text", entry()]), (False, 1, 1, 2)),
        (boxscore_doc(valid_entries, [], valid_entries), (False, 2, 2, None)),
        (boxscore_doc({"PlayersStats": valid_entries}), (False, 0, 1, None)),
        (
            boxscore_doc(valid_entries, ByQuarter=[{"Team": "Owls"}]),
            (False, 0, None, None),
        ),
        (boxscore_doc(Stats={}), (False, 0, None, None)),
        ('{"Stats": [', (False, 0, None, None)),
    ]
    bodies, expected = zip(*cases)
    games = parse_with_headers(spark, "Boxscore", bodies, with_values=with_values)
    actual = sorted(flatten.get_box_score_validation_results(games).collect())
    assert tuple(row[1:] for row in actual) == expected


def test_duplicate_entries_and_partially_parsed_documents_can_be_excluded(spark):
    bodies = [
        boxscore_doc([entry("A"), entry("A")]),
        boxscore_doc([entry("B"), entry(None)]),
    ]
    games = parse_with_headers(spark, "Boxscore", bodies)

    def get_player_ids(**options):
        return values(flatten.box_score_rows(games, **options), "player_id")

    assert get_player_ids() == ["A", "A", "B"]
    assert get_player_ids(distinct=True) == ["A", "B"]
    assert get_player_ids(whole_documents_only=True) == ["A", "A"]


def test_comparison_accepts_any_json_object(spark):
    bodies = ['{"maxA": 1, "maxA": 9, "MaxB": 3}', {"Message": "Not found"}, [], "null"]
    comparisons = flatten.comparison_rows(
        parse_with_headers(spark, "Comparison", bodies)
    )
    assert values(comparisons, "game_id", "max_a", "max_b") == [
        ("L2025_000", 9, None),
        ("L2025_001", None, None),
    ]


def test_failures_report_first_reason_and_valid_json_is_kept_in_bronze(spark):
    games = parse(
        spark,
        response(1, "Header", header_doc(Date="2026-01-05")),
        response(1, "Boxscore", "<html>", status=504),
        response(1, "Comparison", []),
        response(2, "Header", header_doc(), status=404),
        response(2, "Comparison", " null"),
        response(3, "Header", header_doc(Phase=4)),
        response(4, "Header", header_doc(Round=ABSENT)),
    )
    assert values(
        flatten.get_failed_documents(games), "game_code", "api", "status_code", "reason"
    ) == [
        (1, "Boxscore", 504, "not_json"),
        (1, "Comparison", 200, "no_header"),
        (1, "Header", 200, "bad_shape"),
        (2, "Comparison", 200, "bad_shape"),
        (3, "Header", 200, "bad_shape"),
        (4, "Header", 200, "bad_shape"),
    ]
    assert values(flatten.bronze_rows(games, "Comparison"), "raw_json") == [
        " null",
        "[]",
    ]
    assert values(flatten.bronze_rows(games, "Boxscore"), "raw_json") == []


def test_parsing_requires_header_api(spark):
    with pytest.raises(ValueError, match="include Header"):
        parse(spark, apis=["Boxscore"])
