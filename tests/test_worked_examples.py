"""Tests for every exact report and audit, using small inputs and hand-calculated results."""

from datetime import date

import pytest

from courtlake.analytics import queries as analytics
from courtlake.quality import queries as quality
from tests.compare import assert_same_rows
from tests.rows import SEASON as S
from tests.rows import (
    played_game_responses,
    game_keys,
    line,
    response,
    result,
    write_snapshot,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            query(spark, write_snapshot(tmp_path, **tables)).collect(), expected
        )

    return assert_query_result


def totals(code, **stats):
    return game_keys(code) | stats


def test_shooting_rates_are_weighted_by_attempts(check):
    box_scores = [
        *[line(1, "A", points=2, two_points_made=1, two_points_attempted=1)] * 2,
        line(2, "A", points=2, two_points_made=1, two_points_attempted=9),
        line(
            3,
            "A",
            phase="FINALS",
            points=20,
            free_throws_made=20,
            free_throws_attempted=25,
        ),
        line(4, "A", points=50, three_points_made=None),
        line(5, "A", points=50, is_playing=0.0),
    ]
    expected = [
        ("A", S, "regular", 2, 4, 0.2, None, None, 4 / 20),
        ("A", S, "other", 1, 20, None, None, 0.8, 20 / 22),
        ("A", S, "all", 3, 24, 0.2, None, 0.8, 24 / 42),
    ]
    check(analytics.player_shooting_totals, expected, box_scores=box_scores)


def test_career_stats_exclude_conflicting_rows_and_break_ties_by_game_id(check):
    box_scores = [
        line(999, "A", points=12, total_rebounds=10),
        line(1000, "A", points=12, total_rebounds=None, assists=9, team_id=None),
        line(
            1, "A", "M2024", steals=10, blocks_favour=10, is_starter=0.0, team_id="ELK"
        ),
        *(line(2, "A", points=points) for points in (40, 41)),
        line(1, "B", points=None),
        line(1, ""),
    ]
    expected = [
        ("A", 3, 2, 2, 2, 24, 10, 9, 2, 12, "L2025_1000"),
        ("B", 1, 1, 1, 1, None, 0, 0, 0, None, None),
    ]
    check(analytics.player_career_stats, expected, box_scores=box_scores)


def test_per_40_rates_use_only_well_formed_times(check):
    times = ["5:30", "014:30", " 10:00", "10:60", "17", None]
    box_scores = [
        line(n, "A", minutes=time, points=3, assists=1) for n, time in enumerate(times)
    ]
    box_scores += [line(9, "A", assists=None), line(1, "B", minutes="00:00", points=2)]
    check(
        analytics.player_per_40_minutes,
        [("A", S, 2, 1200, 12.0, 0.0, 4.0)],
        box_scores=box_scores,
    )


def test_season_leaders_include_ties_for_tenth_place(check):
    null_stats = dict.fromkeys(["total_rebounds", "assists", "steals", "valuation"])
    player_points = [20, 19, 18, 17, 16, 15, 14, 13, 12, 11, 11, 10]
    box_scores = [
        line(game, f"P{n}", points=points, **null_stats)
        for n, points in enumerate(player_points)
        for game in range(5)
    ]
    box_scores += [
        line(game, "four games", points=game and 50 or None, **null_stats)
        for game in range(5)
    ]
    ranks = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    expected = [
        (S, "points", f"P{n}", 5, float(player_points[n]), rank)
        for n, rank in enumerate(ranks)
    ]
    check(analytics.season_leaders, expected, box_scores=box_scores)


def test_game_with_null_stats_counts_toward_five_game_rolling_window(check):
    game_points = enumerate([10, None, 2, 0, 4, 14], 1)
    box_scores = [
        line(game, "A", points=points, valuation=None) for game, points in game_points
    ]
    averages = [
        (10.0, 10.0),
        (10.0, 10.0),
        (6.0, 6.0),
        (4.0, 4.0),
        (4.0, 4.0),
        (5.0, 6.0),
    ]
    expected = [
        (f"L2025_00{n}_A", "A", S, n, rolling_avg, None, cumulative_avg)
        for n, (rolling_avg, cumulative_avg) in enumerate(averages, 1)
    ]
    check(analytics.player_rolling_form, expected, box_scores=box_scores)


def test_season_change_is_null_after_gap_year(check):
    season_points = {"L2021": 4, "M2021": 8, "L2022": 9, "L2024": 1, "undated": 30}
    box_scores = [
        line(1, "A", season, points=points) for season, points in season_points.items()
    ]
    box_scores += [line(1, "A", "L2023", points=5, phase="PLAYOFFS")]
    expected = [
        ("A", 2021, 2, 6.0, None, None),
        ("A", 2022, 1, 9.0, 6.0, 3.0),
        ("A", 2024, 1, 1.0, None, None),
    ]
    check(analytics.player_season_change, expected, box_scores=box_scores)


def test_returning_to_team_starts_new_stint(check):
    teams = enumerate(["OWL", None, "OWL", "ELK", "OWL"], 1)
    box_scores = [
        line(game, "A", team_id=team, is_playing=0.0) for game, team in teams
    ] * 2
    expected = [
        ("A", S, 1, "OWL", 1, 3, 2, None),
        ("A", S, 2, "ELK", 4, 4, 1, "OWL"),
        ("A", S, 3, "OWL", 5, 5, 1, "ELK"),
    ]
    check(analytics.player_team_stints, expected, box_scores=box_scores)


def test_teammate_pairs_require_five_decided_games_together(check):
    headers = [
        result(n, "ELK", "OWL", 70, score)
        for n, score in enumerate([80, 75, 72, 60, 68, 70])
    ]
    box_scores = [line(game, player) for game in range(6) for player in "AB"] + [
        line(0, "A", points=1)
    ]
    box_scores += [line(game, "C", is_playing=float(game > 0)) for game in range(6)]
    expected = [(S, "OWL", "A", "B", 5, 3, 1.0)]
    check(
        analytics.teammate_pairs, expected, game_headers=headers, box_scores=box_scores
    )


def test_transfer_links_rosters_into_one_connected_component(check):
    box_scores = [
        line(1, "C"),
        line(2, "B"),
        line(1, "D", "L2024"),
        line(1, ""),
        line(1, "", "L2024"),
    ]
    box_scores += [line(1, player, team_id="ELK") for player in "AC"] + [
        line(1, "E", team_id=None)
    ]
    expected = [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    check(analytics.player_network_groups, expected, box_scores=box_scores)


def test_efficiency_excludes_games_with_three_teams_or_conflicting_rows(check):
    owl_stats = {"points": 30, "two_points_attempted": 10, "free_throws_attempted": 25}
    box_scores = [line(1, "A", offensive_rebounds=1, **owl_stats)] * 2
    box_scores += [
        line(1, "B", team_id="ELK", points=5, turnovers=10, offensive_rebounds=None)
    ]
    box_scores += [
        line(2, team, team_id=team, points=9) for team in ("OWL", "ELK", "FOX")
    ]
    box_scores += [line(3, "A"), line(3, "A", points=1), line(3, "B", team_id="ELK")]
    expected = [(S, "OWL", 1, 20.0, 150.0, 50.0), (S, "ELK", 1, 10.0, 50.0, 150.0)]
    check(analytics.team_efficiency, expected, box_scores=box_scores)


def test_bench_share_requires_starter_and_bench_totals_without_conflicts(check):
    headers = [
        result(1, "OWL", "ELK", 2, 1),
        *(result(n, "ELK", "OWL", 2, 1) for n in (2, 3)),
    ]
    comparisons = [
        totals(1, points_starters_a=50, points_bench_a=20, points_bench_b=9),
        totals(
            2,
            points_starters_b=25,
            points_bench_b=5,
            steals_starters_a=0,
            steals_bench_a=0,
        ),
        *(totals(3, points_starters_b=1, points_bench_b=points) for points in (1, 2)),
    ]
    expected = [
        (S, "OWL", "points", 2, 75, 25, 0.25),
        (S, "ELK", "steals", 1, 0, 0, None),
    ]
    check(
        analytics.team_bench_share,
        expected,
        game_headers=headers,
        game_comparisons=comparisons,
    )


def test_overtime_win_counts_as_comeback_for_trailing_quarters(check):
    scores = {"a": [10, 20, 30, 10], "b": [20, 10, 20, 20]}
    quarters = {
        f"score_quarter_{n + 1}_{side}": scores[side][n]
        for side in "ab"
        for n in range(4)
    }
    headers = [
        result(1, "OWL", "ELK", 80, 75, **quarters),
        result(2, "OWL", "ELK", 1, 2),
    ]
    expected = [
        (S, "OWL", 1, 1, 10.0, 20.0, 1, 1),
        (S, "OWL", 2, 1, 20.0, 10.0, 0, 0),
        (S, "OWL", 3, 1, 30.0, 20.0, 0, 0),
        (S, "OWL", 4, 1, 10.0, 20.0, 0, 0),
        (S, "ELK", 1, 1, 20.0, 10.0, 0, 0),
        (S, "ELK", 2, 1, 10.0, 20.0, 0, 0),
        (S, "ELK", 3, 1, 20.0, 30.0, 1, 0),
        (S, "ELK", 4, 1, 20.0, 10.0, 0, 0),
    ]
    check(analytics.team_quarter_scoring, expected, game_headers=headers)


def test_head_to_head_combines_home_and_away_games(check):
    headers = [result(1, "OWL", "ELK", 90, 70), result(2, "ELK", "OWL", 75, 70)] * 2
    headers += [result(1, "OWL", "ELK", 60, 63, "M2024"), result(3, "OWL", "ELK", 0, 0)]
    headers += [result(4, "OWL", "OWL", 1, 0), result(5, "OWL", None, 1, 0)]
    check(
        analytics.head_to_head,
        [("ELK", "OWL", 3, 2, 2, 1, -4.0, 20)],
        game_headers=headers,
    )


def test_undecided_game_does_not_break_streak(check):
    headers = [
        result(n, "OWL", "ELK", score, 5)
        for n, score in enumerate([9, 9, 5, None, 9, 1, 1])
    ]
    expected = [(S, "OWL", 5, 3, 2, -2), (S, "ELK", 5, 2, 3, 2)]
    check(analytics.team_streaks, expected, game_headers=headers)


def test_referees_are_deduplicated_per_game_ignoring_case(check):
    referees = {"referee_1": " weiß ", "referee_2": "WEISS", "referee_3": " "}
    headers = [
        result(1, "OWL", "ELK", 2, 1, fouls_a=20, fouls_b=15, **referees),
        result(2, "OWL", "ELK", 1, 2, fouls_a=9, referee_1="Roe", referee_3="Weiss"),
    ]
    expected = [(S, "WEISS", 2, 0.5, 35.0), (S, "ROE", 1, 0.0, None)]
    check(analytics.referee_season_stats, expected, game_headers=headers)


def test_retry_is_not_counted_as_refetch(check):
    responses = [
        *[response(1, "Header", "", status=429)] * 2,
        response(2, "Header", "", status=503),
        response(2, "Header", "", attempt=3),
        response(3, "Header", "", status=404),
        response(3, "Header", "", day=2),
    ]
    check(
        quality.fetch_retry_report,
        [(S, "Header", 5, 1, 2, 3, 1, 1, 3)],
        api_responses=responses,
    )


def test_revisions_compare_stats_of_non_conflicting_rows(check):
    existing_rows = [line(1, "P1", points=2, steals=None, player="other")] * 2
    existing_rows += [line(1, "P2", points=points) for points in (7, 8)]
    expected = [("L2025_001_P1", "points", 2, 4), ("L2025_001_P1", "steals", None, 0)]
    new_responses = played_game_responses(1, points="4")
    check(
        quality.box_score_revisions,
        expected,
        api_responses=new_responses,
        box_scores=existing_rows,
    )


def test_missing_ranges_cover_first_code_to_last_stored_game(check):
    headers = [result(code, "OWL", "ELK", 1, 0) for code in (2, 3, 3, 7)]
    headers += [result(5, "OWL", "ELK", 1, 0, game_id="L2025_005R")]
    responses = [
        response(code, "Header", "", day=day) for code in (4, 8) for day in (1, 2)
    ]
    responses += [response(5, "Header", "", status=404), response(6, "Boxscore", "")]
    expected = [(S, 1, 1, 1, 0), (S, 4, 6, 3, 1)]
    check(
        quality.missing_game_ranges,
        expected,
        game_headers=headers,
        api_responses=responses,
    )


def test_completeness_requires_all_tables_and_exactly_two_teams(check):
    teams = {1: ["OWL", "ELK"], 2: ["OWL", "ELK", "FOX"], 3: ["OWL", "OWL", None]}
    check(
        quality.silver_completeness,
        [
            (S, "L2025_002", 1, 3, 1, 3),
            (S, "L2025_003", 0, 2, 0, 1),
            (S, "L2025_004", 0, 0, 1, 0),
        ],
        game_headers=[result(code, "OWL", "ELK", 1, 0) for code in (1, 2, 2)],
        box_scores=[
            line(n, str(team), team_id=team) for n in teams for team in teams[n]
        ],
        game_comparisons=[totals(code) for code in (1, 2, 4)],
    )


def test_date_check_flags_invalid_and_out_of_season_dates(check):
    dates = [
        "2025-9-1",
        "2026-08-31",
        "2025-08-31",
        "2026-02-29",
        "25-10-05",
        " 2025-10-05",
    ]
    headers = [
        result(n, "OWL", "ELK", 1, 0, date=game_date)
        for n, game_date in enumerate(dates)
    ] * 2
    expected = [
        (S, f"L2025_00{n}", dates[n], None, None, "bad_date") for n in (3, 4, 5)
    ]
    expected += [
        (S, "L2025_002", "2025-08-31", date(2025, 8, 31), 2024, "wrong_season")
    ]
    check(quality.game_date_check, expected, game_headers=headers)


def test_conflicting_columns_are_listed_in_schema_order(check):
    box_scores = [
        line(1, "A", points=4),
        line(1, "A", points=None, dorsal="7"),
        line(1, "A", points=6),
    ]
    box_scores += [line(1, "A", points=4), line(1, "B"), line(1, "B")]
    expected = [("L2025_001_A", 3, "dorsal,points", 4, 6)]
    check(quality.conflicting_box_score_rows, expected, box_scores=box_scores)


def test_score_reconciliation_sums_all_distinct_row_versions(check):
    headers = [result(1, "OWL", "ELK", 10, 8), result(2, "OWL", "ELK", 0, 0)]
    headers += [result(3, "OWL", "ELK", 0, 3)]
    box_scores = [line(1, "A", points=points) for points in (10, 10, 2)]
    box_scores += [line(3, "A"), line(3, "B", team_id="ELK", points=3)]
    expected = [
        ("L2025_001", "a", "OWL", 10, 2, 12, 2),
        ("L2025_001", "b", "ELK", 8, 0, None, None),
    ]
    check(
        quality.score_reconciliation,
        expected,
        game_headers=headers,
        box_scores=box_scores,
    )


def test_comparison_reconciliation_skips_totals_missing_from_either_source(check):
    reported_totals = {"points_starters_a": 6, "points_bench_a": 5, "steals_bench_a": 1}
    box_scores = [
        line(1, "A", points=6),
        line(1, "B", is_starter=0.0, points=4, steals=None),
    ]
    check(
        quality.comparison_reconciliation,
        [("L2025_001", "a", "bench", "points", 5, 4)],
        game_headers=[result(1, "OWL", "ELK", 0, 0)],
        box_scores=box_scores * 2,
        game_comparisons=[totals(1, points_bench_b=9, **reported_totals)],
    )


def test_preferred_name_is_chosen_by_game_count_not_row_count(check):
    names = [
        (1, "doe"),
        (2, "doe"),
        (2, "Doe"),
        (3, "Doe"),
        *[(4, "DOE")] * 3,
        (5, None),
    ]
    box_scores = [line(game, "A", player=name) for game, name in names] + [
        line(1, "B", player="Roe")
    ]
    check(quality.player_name_variants, [("A", 3, "Doe", 2, 4)], box_scores=box_scores)
