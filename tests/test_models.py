"""Check ratings, models and sketches against reference implementations and held-out data."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from courtlake import schemas
from courtlake.analytics import sketches
from courtlake.analytics.trusted import get_decided_games, get_valid_player_rows
from courtlake.models import elo, forecasts, margins, scouting
from courtlake.sources.snapshot import Snapshot
from tests.compare import assert_same_rows
from tests.rows import frame, line, result, values

# The lower limit splits L2025 into connected components; the first is rated with iterative joins.
TASK_LIMITS = [1000, 6]


@pytest.fixture(scope="module")
def schedule():
    """Build two seasons, one with disconnected team groups. A team may play twice in a round."""
    rng = random.Random(0)
    groups = [
        ("L2025", "ABCD", 12),
        ("L2025", "XY", 2),
        ("L2025", "VW", 1),
        ("M2025", "ABX", 5),
    ]
    game_specs = [
        (season, teams)
        for season, teams, game_count in groups
        for _ in range(game_count)
    ]
    return [
        result(code, *rng.sample(teams, 2), *rng.sample(range(60, 99), 2), season)
        | {"round": rng.choice([-1, 2, 10])}
        for code, (season, teams) in enumerate(game_specs)
    ]


@pytest.fixture(scope="module")
def headers(spark, schedule):
    undecided_games = [
        result(90, "A", "B", 70, 70),
        result(91, "A", "A", 70, 60),
        result(92, "A", None, 70, 60),
        result(93, "A", "B", 70, 60),
        result(93, "A", "B", 35, 30),
    ]
    return frame(
        spark, [*schedule, schedule[0], *undecided_games], schemas.HEADERS_SCHEMA
    )


@pytest.fixture(scope="module")
def archive(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.1"))


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.01"))


def team_season_keys(game):
    return [(game["season_code"], game[f"team_id_{side}"]) for side in "ab"]


@pytest.mark.parametrize("limit", TASK_LIMITS)
def test_elo_matches_sequential_round_updates(schedule, headers, limit):
    ratings = defaultdict(lambda: 1500.0)
    for _, games in groupby(
        sorted(schedule, key=lambda g: g["round"]), key=lambda g: g["round"]
    ):
        prior_ratings = ratings.copy()
        for game in games:
            home, away = team_season_keys(game)
            expected_score = 1 / (
                1 + 10 ** ((prior_ratings[away] - prior_ratings[home]) / 400)
            )
            delta = 20 * ((game["score_a"] > game["score_b"]) - expected_score)
            ratings[home] += delta
            ratings[away] -= delta
    actual = values(elo.elo_ratings(headers, limit), "season_code", "team_id", "rating")
    assert_same_rows(actual, [(*team, rating) for team, rating in ratings.items()])


def test_join_based_elo_handles_many_rounds(spark):
    games = [result(code, "A", "B", 70 + code % 3 * 2, 71) for code in range(34)]
    headers_df = frame(spark, games, schemas.HEADERS_SCHEMA)
    single_task, join_based = (
        elo.elo_ratings(headers_df, limit).collect() for limit in TASK_LIMITS
    )
    assert_same_rows(join_based, single_task)


@pytest.mark.parametrize("limit", TASK_LIMITS)
def test_adjusted_margins_match_closed_form_solution(schedule, headers, limit):
    teams = sorted({team for game in schedule for team in team_season_keys(game)})
    design = np.array(
        [
            [
                (t == team_season_keys(g)[0]) - (t == team_season_keys(g)[1])
                for t in teams
            ]
            for g in schedule
        ]
    )
    score_margins = [game["score_a"] - game["score_b"] for game in schedule]
    ratings = np.linalg.solve(
        design.T @ design + np.eye(len(teams)), design.T @ score_margins
    )
    actual = values(
        margins.adjusted_margins(headers, limit), "season_code", "team_id", "strength"
    )
    assert_same_rows(
        actual, [(*team, 100 + float(r)) for team, r in zip(teams, ratings)]
    )


def error_ratio_to_baseline(forecast_df, label, prediction, baseline):
    ratio_expr = (
        f"avg(pow({prediction} - {label}, 2)) / avg(pow({baseline}D - {label}, 2))"
    )
    return forecast_df.selectExpr(ratio_expr).first()[0]


def test_home_win_forecasts_beat_win_rate_baseline(archive):
    train_df = get_decided_games(archive.headers).where("season_code NOT LIKE '%2025'")
    (home_win_rate,) = values(train_df, "avg(int(score_a > score_b))")
    forecast_df = forecasts.home_win_probabilities(archive.headers, 2025)
    assert (
        error_ratio_to_baseline(
            forecast_df, "int(home_won)", "home_win_probability", home_win_rate
        )
        < 0.97
    )


def test_points_forecasts_beat_mean_baseline(archive):
    train_df = get_valid_player_rows(archive.box_scores, ["points"]).where(
        "season_code NOT LIKE '%2025'"
    )
    (mean,) = values(train_df, "avg(points)")
    forecast_df = forecasts.points_forecasts(archive.box_scores, 2025)
    assert (
        error_ratio_to_baseline(forecast_df, "points", "predicted_points", mean) < 0.85
    )


@pytest.mark.parametrize(
    ("forecast", "table", "outcome", "key", "predicted"),
    [
        (
            forecasts.home_win_probabilities,
            "headers",
            "score_a",
            "game_id",
            "home_win_probability",
        ),
        (
            forecasts.points_forecasts,
            "box_scores",
            "points",
            "game_player_id",
            "predicted_points",
        ),
    ],
)
def test_forecasts_have_no_leakage_from_current_or_later_rounds(
    sample, forecast, table, outcome, key, predicted
):
    original_df = getattr(sample, table)
    is_future = "season_code LIKE '%2025' AND round >= 4"
    perturbed_df = original_df.withColumn(
        outcome, F.expr(f"if({is_future}, {outcome} * 3, {outcome})")
    )
    eval_keys_df = original_df.where("round <= 4").select(key)
    before, after = (
        values(forecast(df, 2025).join(eval_keys_df, key, "left_semi"), key, predicted)
        for df in (original_df, perturbed_df)
    )
    assert len({prediction for _, prediction in before}) > 10
    assert_same_rows(before, after)


def test_forecasts_fall_back_to_baselines_without_past_seasons(spark, headers):
    probabilities_df = forecasts.home_win_probabilities(headers, 2025)
    assert set(values(probabilities_df, "home_win_probability")) == {0.5}
    rows = [
        line(game, "A", points=points) for game, points in enumerate([4, None, 8, 0])
    ]
    points_df = forecasts.points_forecasts(
        frame(spark, rows, schemas.BOX_SCORES_SCHEMA), 2025
    )
    assert values(points_df, "points", "predicted_points") == [(0, 6.0), (8, 4.0)]


def test_forecast_models_fit_on_small_training_sets(spark):
    def make_season(season_code, game_count):
        matchups = [("TOP", "LOW", 90, 60), ("LOW", "TOP", 60, 90)]
        return [
            result(game, *matchups[game % 2], season=season_code)
            for game in range(game_count)
        ]

    headers_df = frame(
        spark,
        make_season("L2024", 10) + make_season("L2025", 4),
        schemas.HEADERS_SCHEMA,
    )
    forecast_df = forecasts.home_win_probabilities(headers_df, 2025)
    probabilities = dict(values(forecast_df, "game_id", "home_win_probability"))
    assert 0 < probabilities["L2025_003"] < 0.4 and 0.6 < probabilities["L2025_002"] < 1

    train_rows = [line(game, "A", "L2024", points=20 + game % 3) for game in range(4)]
    box_scores_df = frame(
        spark,
        train_rows + [line(game, "B", points=18) for game in (1, 2)],
        schemas.BOX_SCORES_SCHEMA,
    )
    assert values(
        forecasts.points_forecasts(box_scores_df, 2025), "predicted_points"
    ) != [18.0]


@pytest.mark.parametrize("limit", [1, 10**6], ids=["with joins", "in a task"])
def test_adjusted_margins_raise_on_non_convergence(headers, monkeypatch, limit):
    monkeypatch.setattr(margins, "MAX_ITERATIONS", 1)
    with pytest.raises(Exception, match="didn't converge"):
        margins.adjusted_margins(headers, limit).collect()


def standardised_profiles(box_scores_df):
    stats = list(scouting.PROFILE_STATS)
    pdf = (
        box_scores_df.toPandas()
        .drop_duplicates()
        .drop_duplicates("game_player_id", keep=False)
    )
    pdf = pdf[(pdf.is_playing == 1) & (pdf.player_id != "")].dropna(subset=stats)
    player_seasons = pdf.groupby(["player_id", "season_code"])
    means = player_seasons[stats].mean()[player_seasons.size() >= 5]
    return (means - means.mean()) / means.std(ddof=0)


def test_similar_players_match_brute_force_nearest_neighbours(sample):
    profiles = standardised_profiles(sample.box_scores)
    player_ids = profiles.index.get_level_values("player_id")
    expected = [
        (*key, rank, float(distance))
        for key, vector in zip(profiles.index, profiles.to_numpy())
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(profiles[player_ids != key[0]] - vector, axis=1))[
                :5
            ],
            start=1,
        )
    ]
    actual_df = scouting.similar_players(sample.box_scores)
    assert_same_rows(
        values(actual_df, "player_id", "season_code", "place", "distance"), expected
    )


def test_five_roles_explain_most_profile_variance(sample):
    profiles = standardised_profiles(sample.box_scores)
    roles_pdf = scouting.player_roles(sample.box_scores).toPandas()
    roles_pdf = roles_pdf.set_index(["player_id", "season_code"]).sort_index()
    assert roles_pdf.index.equals(profiles.index)
    assert set(roles_pdf.role) == set(range(5))
    residuals = profiles - profiles.groupby(roles_pdf.role).transform("mean")
    assert list(roles_pdf.distance) == pytest.approx(
        list(np.linalg.norm(residuals, axis=1))
    )
    assert (roles_pdf.distance**2).sum() < 0.45 * (profiles**2).to_numpy().sum()


@pytest.mark.parametrize(
    "scoring", [[3], [3, 3, 3], [3, 3, 9], [3] * 40 + [4, 5, 6, 7]]
)
def test_role_count_matches_distinct_profile_count(spark, scoring):
    rows = [
        line(game, f"P{n}", points=p)
        for n, p in enumerate(scoring)
        for game in range(5)
    ]
    roles_df = scouting.player_roles(frame(spark, rows, schemas.BOX_SCORES_SCHEMA))
    assert set(values(roles_df, "role")) == set(range(len(set(scoring))))


def test_empty_role_clusters_are_filled(spark, monkeypatch):
    monkeypatch.setattr(
        scouting, "KMeans", lambda **kwargs: KMeans(**kwargs | {"k": 2})
    )
    rows = [line(game, f"P{n}", points=n * n) for n in range(8) for game in range(5)]
    roles_df = scouting.player_roles(frame(spark, rows, schemas.BOX_SCORES_SCHEMA))
    assert set(values(roles_df, "role")) == set(range(5))


def test_distinct_counts_are_within_five_percent(archive):
    df = archive.box_scores.where("player_id != ''").select(
        "season_code", "player_id", "game_id"
    )
    groups = defaultdict(list)
    for row in df.collect():
        for scope in (("season", row[0]), ("year", row[0][-4:]), ("all", "all")):
            groups[scope].append(row)
    actual = sketches.distinct_counts(archive.box_scores).collect()
    assert len(actual) == len(groups)
    for level, scope, row_count, player_count, game_count in actual:
        _, player_ids, game_ids = zip(*groups[level, scope])
        assert row_count == len(game_ids)
        assert player_count == pytest.approx(len(set(player_ids)), rel=0.05)
        assert game_count == pytest.approx(len(set(game_ids)), rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark):
    row_count = 20_000
    box_scores_df = spark.range(row_count).selectExpr(
        "'L2025' AS season_code",
        "1D AS is_playing",
        f"id * 7919 % {row_count} + 1 AS points",
        "if(id = 0, 3L, NULL) AS assists",
        "bigint(NULL) AS total_rebounds",
        "bigint(NULL) AS valuation",
    )
    actual = sketches.stat_quantiles(box_scores_df).collect()
    assert len(actual) == 10
    for _, stat, percentile, value_count, estimate in actual:
        if stat == "points":
            assert value_count == row_count
            assert estimate == pytest.approx(
                row_count * percentile / 100, abs=0.005 * row_count
            )
        else:
            assert (stat, value_count, estimate) == ("assists", 1, 3)
