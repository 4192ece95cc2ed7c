"""Tests for load watermarks, stop conditions and run records."""

from datetime import datetime

import pytest

from courtlake import schemas
from courtlake.feed import queries, seasons
from courtlake.feed.watermarks import resolve_requests, watermarks
from tests.rows import (
    played_game_responses,
    frame,
    response,
    result,
    unplayed_game_responses,
    values,
    write_file,
)


def final_fours(codes, **response_kwargs):
    return [
        row
        for code in codes
        for row in played_game_responses(code, "FINAL FOUR", **response_kwargs)
    ]


@pytest.fixture(params=[2, seasons.CODES_PER_BLOCK], ids=["many blocks", "one block"])
def walk(request, monkeypatch, spark):
    monkeypatch.setattr(seasons, "CODES_PER_BLOCK", request.param)

    def get_outcomes(responses, failure_limit):
        return seasons.get_full_season_outcomes(
            frame(spark, responses, schemas.RESPONSES_SCHEMA), failure_limit
        )

    return get_outcomes


def test_season_stops_after_final_four_or_when_failure_limit_is_exceeded(walk):
    responses = [
        *final_fours([0, 2, 3, 5, 10, 11], season="finished"),
        *final_fours([2, 3], season="finished", attempt=2),
        *unplayed_game_responses(1, season="at limit"),
        *played_game_responses(2, season="at limit"),
        *unplayed_game_responses(1, season="past limit"),
        *unplayed_game_responses(7, season="past limit"),
        *played_game_responses(8, season="past limit"),
        *unplayed_game_responses(1, season="both"),
        *final_fours([2, 3, 4, 5], season="both"),
        response(5, "Boxscore", "", season="both", attempt=2),
    ]
    summaries_df = seasons.summarize_seasons(walk(responses, failure_limit=3))
    columns = [
        "season_code",
        "last_game_code",
        "stop_reason",
        "failed_documents",
        "games_cut",
    ]
    assert values(summaries_df, *columns) == [
        ("at limit", 2, "end_of_input", 3, 0),
        ("both", 5, "final_four", 4, 0),
        ("finished", 10, "final_four", 0, 1),
        ("past limit", 7, "failure_limit", 6, 1),
    ]


def test_run_record_counts_games_by_stage_and_lists_unknown_phases(walk):
    cup_responses = [
        row
        for code in (2, 9, 10, 100)
        for row in played_game_responses(code, "SUPER CUP")
    ]
    outcomes_df = walk(
        [*played_game_responses(1), *cup_responses, *unplayed_game_responses(11)],
        failure_limit=0,
    )
    (record,) = seasons.build_run_records(outcomes_df, "20260630_080000").collect()
    assert (record.competition, record.run_stamp) == ("L", "20260630_080000")
    assert (record.total_games, record.regular_season_games, record.unknown_games) == (
        4,
        1,
        3,
    )
    assert (record.failed_extractions, record.game_code_counter) == (3, 11)
    assert record.unknown_phases == [("SuperCup", 3, "2,9,10")]


def test_season_with_sparse_game_codes_has_one_run_record(walk):
    cup_responses = [
        row for code in (1, 1_000_001) for row in played_game_responses(code, "CUP")
    ]
    records_df = seasons.build_run_records(
        walk(cup_responses, failure_limit=0), "20260630_080000"
    )
    assert values(records_df, "total_games", "unknown_phases[0].game_codes") == [
        (2, "1,1000001")
    ]


def test_watermarks_compare_codes_as_numbers(spark):
    headers = [
        result(999, "A", "B", 1, 0),
        result(1000, "A", "B", 1, 0),
        result(1, "A", "B", 1, 0, season="M2025", game_id="M2025_007R"),
    ]
    responses = [
        *played_game_responses(1000),
        *played_game_responses(1001),
        *played_game_responses(1002, status=429),
    ]
    watermarks_df = watermarks(
        frame(spark, headers, schemas.HEADERS_SCHEMA),
        frame(spark, responses, schemas.RESPONSES_SCHEMA),
    )
    assert values(watermarks_df, *watermarks_df.columns) == [
        ("L2025", 1000, 1001, 1),
        ("M2025", None, 1, 0),
    ]


def test_load_starts_at_first_game_when_header_table_is_missing(spark, tmp_path):
    write_file(
        tmp_path / "api_responses.parquet",
        played_game_responses(4),
        schemas.RESPONSES_SCHEMA,
    )
    assert queries.season_watermarks(spark, str(tmp_path)).collect() == [
        ("L2025", None, 1, 1)
    ]


def test_start_code_applies_only_to_first_season_of_request(spark):
    defaults = {"competition": "L", "requested_at": datetime(2026, 8, 31, 23, 59, 59)}
    requests = [
        {"request_id": 1},
        {
            "request_id": 2,
            "season_codes": [None, "M2024", "L2025", "M2024"],
            "game_code_start": 9,
        },
        {"request_id": 3, "season_codes": [None]},
        {"request_id": 4, "season_codes": ["new"], "failed_extractions_limit": 0},
    ]
    plan_df = resolve_requests(
        frame(
            spark, [defaults | request for request in requests], schemas.REQUESTS_SCHEMA
        ),
        frame(spark, [result(12, "A", "B", 1, 0)], schemas.HEADERS_SCHEMA),
    )
    assert values(
        plan_df, "request_id", "position", "season_code", "start_code", "failure_limit"
    ) == [
        (1, 1, "L2025", 13, 50),
        (2, 1, "M2024", 9, 50),
        (2, 2, "L2025", 1, 50),
        (4, 1, "new", 1, 0),
    ]
