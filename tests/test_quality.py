"""Check inference-based data quality audits against known ground truth. All names are fictional."""

import numpy as np
import pytest

from courtlake import schemas
from courtlake.quality import feed, headers, identities, outliers
from courtlake.runtime import checkpoint
from tests.rows import (
    played_game_responses,
    frame,
    line,
    response,
    result,
    unplayed_game_responses,
    values,
)


@pytest.fixture(scope="module")
def rosters(spark):
    def make_player_rows(player_id, name, year, games, team="OWL", dorsal="7"):
        fields = {
            "player": name,
            "team_id": team,
            "dorsal": dorsal,
            "points": len(player_id),
        }
        return [line(game, player_id, f"L{year}", **fields) for game in games]

    rows = [
        *make_player_rows("old", "MÜLER, JAN", 2023, [1, 2]),
        *make_player_rows("newer", "Jan Muler", 2024, [1, 2], team="ELK"),
        *make_player_rows("newest", "MULER, JAN", 2024, [5], team="ELK", dorsal="8"),
        *make_player_rows("namesake", "MULER, JAN", 2025, [1], team="FOX", dorsal="99"),
        *make_player_rows("twin 1", "ROE, KIM", 2025, [1, 3], dorsal="1"),
        *make_player_rows("twin 2", "ROE, KIM", 2025, [2, 4], dorsal="2"),
        *make_player_rows("", "MULER, J.", 2024, [6], team="ELK", dorsal="8"),
        *make_player_rows("", "ROE, KIM", 2025, [7], dorsal=None),
        *make_player_rows("", None, 2025, [8], dorsal="2"),
        *make_player_rows("", "POE, ARI", 2025, [9], dorsal="2"),
    ]
    return frame(spark, rows, schemas.BOX_SCORES_SCHEMA)


@pytest.fixture(scope="module")
def resolved(rosters):
    return checkpoint(identities.resolve(rosters))


def test_links_changed_ids_but_not_different_players_with_same_name(resolved):
    assert values(resolved.filter("player_id != ''"), "player_id", "person_id") == [
        ("namesake", "namesake"),
        ("newer", "old"),
        ("newest", "old"),
        ("old", "old"),
        ("twin 1", "twin 1"),
        ("twin 2", "twin 2"),
    ]


def test_blank_ids_resolve_only_on_unambiguous_match(resolved):
    assert values(
        resolved.filter("player_id = ''"), "game_player_id", "person_id", "method"
    ) == [
        ("L2024_006_", "old", "roster_name_and_dorsal"),
        ("L2025_007_", None, "unresolved"),
        ("L2025_008_", "twin 2", "roster_dorsal"),
        ("L2025_009_", None, "unresolved"),
    ]


def test_person_average_includes_linked_and_blank_ids(rosters):
    averages_df = identities.averages_per_person(rosters).filter(
        "season_code = 'L2024'"
    )
    assert values(averages_df, "person_id", "points_average") == [
        ("old", (5 + 5 + 6 + 0) / 4)
    ]


def test_outliers_are_relative_to_player_and_minutes(spark):
    rng = np.random.default_rng(0)
    assist_rates = {"guard": 12, **{f"centre {n}": 1 for n in range(10)}}
    baseline_rows = [
        line(game, player, assists=int(rng.poisson(rate)))
        for player, rate in assist_rates.items()
        for game in range(30)
    ]
    edge_case_rows = [
        line(40, "guard", assists=14),
        line(41, "centre 0", assists=14),
        line(41, "centre 0", assists=14),
        line(42, "guard", assists=14, minutes="01:00"),
        line(43, "centre 1", assists=14, points=5),
        line(44, "centre 2", assists=None, minutes=None),
        line(45, "newcomer", assists=4),
    ]
    actual_df = outliers.unusual_figures(
        frame(spark, baseline_rows + edge_case_rows, schemas.BOX_SCORES_SCHEMA)
    )
    assert values(actual_df, "game_player_id", "stat", "likely_error") == [
        ("L2025_041_centre 0", "assists", True),
        ("L2025_042_guard", "assists", True),
    ]


def test_flags_extreme_stats_not_covered_by_arithmetic_checks(spark):
    rng = np.random.default_rng(0)

    def make_valid_row(game, player):
        valuation, plus_minus, minutes = map(int, rng.normal([8, 0, 22], [6, 9, 4]))
        count_stats = {
            "fouls_received": int(rng.poisson(2)),
            "assists": int(rng.poisson(2)),
        }
        signed_stats = {
            "valuation": valuation,
            "plus_minus": plus_minus if game % 3 else None,
        }
        return line(
            game, player, minutes=f"{minutes}:00", **count_stats, **signed_stats
        )

    injected_errors = {
        "A": {"valuation": 500},
        "B": {"plus_minus": -300},
        "C": {"minutes": "400:00", "assists": 40},
        "D": {"fouls_received": 90},
        "E": {"blocks_against": 30},
    }
    rows = [make_valid_row(game, player) for player in "ABCDEFGH" for game in range(30)]
    rows += [
        make_valid_row(40, player) | errors
        for player, errors in injected_errors.items()
    ]
    actual_df = outliers.unusual_figures(frame(spark, rows, schemas.BOX_SCORES_SCHEMA))
    expected = sorted(
        (player, stat) for player, errors in injected_errors.items() for stat in errors
    )
    assert values(actual_df.filter("likely_error"), "player_id", "stat") == expected
    assert values(actual_df.filter("by_chance < 0.01"), "player_id", "stat") == expected


def test_name_and_jersey_number_do_not_link_across_competitions(spark):
    player_fields = {"player": "SMITH, JOHN", "dorsal": "7"}
    rows = [
        line(1, "first", "AAA2021", **player_fields),
        line(1, "second", "ZZZ2025", team_id="ELK", **player_fields),
        line(1, "", "MMM2023", team_id="FOX", **player_fields),
        line(1, "", "AAA2022", team_id="YAK", **player_fields),
    ]
    actual_df = identities.resolve(frame(spark, rows, schemas.BOX_SCORES_SCHEMA))
    expected = [("", "first"), ("", None), ("first", "first"), ("second", "second")]
    assert values(actual_df, "player_id", "person_id") == expected


def test_conflicting_scores_are_resolved_by_rule_precedence(spark):
    versions = {
        1: [(80, "40:00"), (80, None), (None, "45:00")],
        2: [(80, "40:00"), (82, "45:00")],
        3: [(41, "20:00"), (82, "40:00")],
        4: [(81, "40:00"), (82, "40:00")],
        5: [(80, "40:00"), (80, "40:00")],
    }
    games = [
        result(code, "OWL", "ELK", score, 70, game_time=game_time)
        for code in versions
        for score, game_time in versions[code]
    ]
    player_rows = [line(2, "A", points=80), line(2, "B", points=70, team_id="ELK")]
    actual_df = headers.disputed_scores(
        frame(spark, games, schemas.HEADERS_SCHEMA),
        frame(spark, player_rows * 2, schemas.BOX_SCORES_SCHEMA),
    )
    assert sorted(actual_df.collect()) == [
        ("L2025_001", 3, 80, 70, "agreed"),
        ("L2025_002", 2, 80, 70, "box_score"),
        ("L2025_003", 2, 82, 70, "game_clock"),
        ("L2025_004", 2, None, None, "unsettled"),
    ]


def test_overtime_points_equal_final_score_minus_quarter_totals(spark):
    quarters = {
        f"score_quarter_{q}_{side}": 20 for q in schemas.QUARTERS for side in "ab"
    }
    games = [
        result(1, "OWL", "ELK", 99, 95, game_time="50:00", **quarters),
        result(2, "OWL", "ELK", 82, 80, game_time="40:00", **quarters),
        result(
            3,
            "OWL",
            "ELK",
            82,
            80,
            game_time="40:00",
            **quarters | {"score_quarter_1_a": 22},
        ),
    ]
    actual_df = headers.overtime_scoring(frame(spark, games, schemas.HEADERS_SCHEMA))
    assert values(
        actual_df, "game_id", "periods", "overtime_a", "overtime_b", "consistent"
    ) == [
        ("L2025_001", 2, 19, 15, True),
        ("L2025_002", 0, 2, 0, False),
    ]


def test_schema_drift_counts_fields_by_raw_json_type(spark):
    entries = [
        {"n": 1},
        {"n": -2.5},
        {"n": 3},
        {"n": "4"},
        {"N": None},
        "no object",
        [{"n": 1}],
    ]
    responses = [
        response(
            1,
            "Boxscore",
            {"Stats": [{"PlayersStats": entries}, 7, {"PlayersStats": {}}]},
        ),
        response(1, "Header", '{"a.b": 1, "a.b": false, "": {}}'),
        response(2, "Header", [{"not": "an object"}]),
    ]
    actual_df = feed.schema_drift(frame(spark, responses, schemas.RESPONSES_SCHEMA))
    assert values(
        actual_df, "level", "field", "json_type", "occurrences", "documents"
    ) == [
        ("document", "", "object", 1, 1),
        ("document", "Stats", "array", 1, 1),
        ("document", "a.b", "boolean", 1, 1),
        ("player", "N", "null", 1, 1),
        ("player", "n", "number", 3, 1),
        ("player", "n", "string", 1, 1),
    ]


def test_refetches_documents_only_for_played_games(spark):
    responses = [
        response(1, "Header", ""),
        *played_game_responses(1)[1:],
        played_game_responses(2)[0],
        response(2, "Boxscore", "", status=429, day=3),
        *unplayed_game_responses(3),
    ]
    actual_df = feed.documents_to_refetch(
        frame(spark, responses, schemas.RESPONSES_SCHEMA)
    )
    assert values(actual_df, "game_code", "api", "need", "last_asked") == [
        (1, "Header", "not_json", "20260101_120000"),
        (2, "Boxscore", "throttled", "20260103_120000"),
        (2, "Comparison", "never_asked", None),
    ]
