"""Team and referee reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.analytics.averages import regular_season
from courtlake.analytics.trusted import (
    TEAM_SEASON_KEY,
    explode_by_team,
    get_decided_games,
    find_oversized_team_seasons,
    get_team_results,
)
from courtlake.functions.arithmetic import safe_divide
from courtlake.operators.sequences import with_run_ids
from courtlake.operators.versions import (
    deduplicate_with_conflict_check,
    get_consistent_records,
)
from courtlake.operators.windows import with_rank
from courtlake.runtime import checkpoint
from courtlake.schemas import QUARTERS, SIDES, UNIT_COLUMNS, UNIT_STATS


def build_game_facts(
    headers: DataFrame, box_scores: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Build a fact table with one row per decided game and team from the three silver tables.

    Each table is reduced to one row per game, or per game and team, before it is joined.
    """
    comparison_columns = [
        f"{name}_{side}" for name in ("points_bench", "max_lead") for side in SIDES
    ]
    games = get_decided_games(headers, ["round", "phase"]).join(
        get_consistent_records(comparisons, "game_id", comparison_columns),
        "game_id",
        "left",
    )
    top_scorer_expr = (
        "min_by(player_id, (-points, player_id)) FILTER (WHERE points IS NOT NULL)"
    )
    lineup_stats = (
        box_scores.filter("is_playing = 1 AND player_id != ''")
        .groupBy("game_id", "team_id", "player_id")
        .agg(F.expr("max(points) AS points"))
        .groupBy("game_id", "team_id")
        .agg(
            F.expr("count(*) AS players_used"),
            F.expr("max(points) AS top_points"),
            F.expr(f"{top_scorer_expr} AS top_scorer_id"),
        )
    )
    return (
        get_team_results(
            games, bench_points="points_bench_{own}", max_lead="max_lead_{own}"
        )
        .join(lineup_stats, ["game_id", "team_id"], "left")
        .selectExpr(
            "game_id",
            "team_id",
            "season_code",
            "round",
            "phase",
            "side = 'a' AS home",
            "opponent_id",
            "points_for",
            "points_against",
            "won",
            "bench_points",
            "max_lead",
            "zeroifnull(players_used) AS players_used",
            "top_points",
            "top_scorer_id",
        )
    )


def standings(headers: DataFrame) -> DataFrame:
    """Compute regular-season standings, ranked by wins, point difference, then points scored."""
    team_records = (
        get_team_results(regular_season(get_decided_games(headers, ["phase"])))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.expr("count_if(won) AS wins"),
            F.expr("count_if(NOT won) AS losses"),
            F.expr("count_if(won AND side = 'a') AS home_wins"),
            F.expr("count_if(won AND side = 'b') AS away_wins"),
            F.expr("sum(points_for) AS points_for"),
            F.expr("sum(points_against) AS points_against"),
        )
    )
    ranked = with_rank(
        checkpoint(team_records),
        "place",
        ["season_code"],
        block=F.expr("struct(-wins, points_against - points_for)"),
        order=F.desc("points_for"),
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def efficiency(box_scores: DataFrame) -> DataFrame:
    """Compute pace, and points scored and allowed per 100 possessions, by team and season.

    A game is included only if its box score has exactly two teams and no conflicting rows.
    """
    game_key = ["season_code", "game_id"]
    # A free throw counts as 0.44 of a possession. Scale by 100 to keep the sums exact.
    possessions_expr = """
        44 * zeroifnull(free_throws_attempted) + 100 * (
            zeroifnull(two_points_attempted) + zeroifnull(three_points_attempted)
            + zeroifnull(turnovers) - zeroifnull(offensive_rebounds))"""
    value_exprs = [
        "team_id",
        "zeroifnull(points) AS points",
        f"{possessions_expr} AS hundredths",
    ]
    games = (
        deduplicate_with_conflict_check(
            box_scores, [*game_key, "game_player_id"], value_exprs
        )
        .groupBy(*game_key, "team_id")
        .agg(
            F.expr("sum(points) AS points"),
            F.expr("sum(hundredths) AS hundredths"),
            F.expr("bool_and(agreed) AS agreed"),
        )
        .groupBy(*game_key)
        .agg(
            F.expr(
                "count(*) = 2 AND count(team_id) = 2 AND bool_and(agreed) AS usable"
            ),
            F.expr("min(struct(team_id, points, hundredths)) AS a"),
            F.expr("max(struct(team_id, points, hundredths)) AS b"),
        )
        .filter("usable")
    )
    return (
        explode_by_team(games, team_id="{own}.team_id", own="{own}", other="{other}")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(own.hundredths) / (100 * count(*)) AS pace"),
            F.expr(f"{_points_per_100_possessions('own')} AS offensive_rating"),
            F.expr(f"{_points_per_100_possessions('other')} AS defensive_rating"),
        )
    )


def _points_per_100_possessions(team_column: str) -> str:
    return safe_divide(
        f"100 * sum({team_column}.points)", f"sum({team_column}.hundredths) / 100"
    )


def bench_share(headers: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Compute the bench's share of each stat per team and season."""
    games = get_decided_games(headers).join(
        get_consistent_records(comparisons, "game_id", UNIT_COLUMNS), "game_id"
    )
    stat_structs = ", ".join(
        f"struct('{stat}' AS stat, {stat}_starters_{{own}} AS starters,"
        f" {stat}_bench_{{own}} AS bench)"
        for stat in UNIT_STATS
    )
    return (
        explode_by_team(games, stats=f"array({stat_structs})")
        .selectExpr(*TEAM_SEASON_KEY, "inline(stats)")
        .dropna(subset=["starters", "bench"])
        .groupBy(*TEAM_SEASON_KEY, "stat")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(starters) AS starters_total"),
            F.expr("sum(bench) AS bench_total"),
        )
        .withColumn(
            "bench_share",
            F.expr(safe_divide("bench_total", "starters_total + bench_total")),
        )
    )


def quarter_scoring(headers: DataFrame) -> DataFrame:
    """Compute scoring and wins after trailing at quarter end, per team, season and quarter."""
    score_columns = [
        f"score_quarter_{quarter}_{side}" for quarter in QUARTERS for side in SIDES
    ]

    def build_quarter_struct(quarter: int) -> str:
        lead_expr = " + ".join(
            f"score_quarter_{q}_{{own}} - score_quarter_{q}_{{other}}"
            for q in QUARTERS[:quarter]
        )
        return f"""struct(
            {quarter} AS quarter, score_quarter_{quarter}_{{own}} AS scored,
            score_quarter_{quarter}_{{other}} AS allowed, {lead_expr} < 0 AS behind)"""

    games = get_decided_games(headers, score_columns).dropna(subset=score_columns)
    return (
        get_team_results(
            games, quarters=f"array({', '.join(map(build_quarter_struct, QUARTERS))})"
        )
        .selectExpr(*TEAM_SEASON_KEY, "won", "inline(quarters)")
        .groupBy(*TEAM_SEASON_KEY, "quarter")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("avg(scored) AS average_for"),
            F.expr("avg(allowed) AS average_against"),
            F.expr("count_if(behind) AS games_trailing"),
            F.expr("count_if(behind AND won) AS comeback_wins"),
        )
    )


def head_to_head_records(headers: DataFrame) -> DataFrame:
    """Compute all-time head-to-head records from the perspective of the team with the lower id."""
    return (
        get_team_results(get_decided_games(headers))
        .filter("team_id < opponent_id")
        .withColumnsRenamed({"team_id": "team_1", "opponent_id": "team_2"})
        .groupBy("team_1", "team_2")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count(DISTINCT season_code) AS seasons"),
            F.expr("count_if(won) AS wins_1"),
            F.expr("count_if(NOT won) AS wins_2"),
            F.expr("avg(margin) AS average_margin"),
            F.expr("max(abs(margin)) AS largest_margin"),
        )
    )


def streaks(headers: DataFrame) -> DataFrame:
    """Compute the longest streaks and current streak (negative if losing) per team and season."""
    results = get_team_results(get_decided_games(headers, ["round"]))
    hot_keys = find_oversized_team_seasons(headers)
    return (
        with_run_ids(results, TEAM_SEASON_KEY, ["round", "game_id"], "won", hot_keys)
        .groupBy(*TEAM_SEASON_KEY, "run", "won")
        .agg(F.expr("count(*) AS length"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.expr("sum(length) AS games"),
            F.expr("max(if(won, length, 0)) AS longest_win_streak"),
            F.expr("max(if(won, 0, length)) AS longest_loss_streak"),
            F.expr("max_by(if(won, length, -length), run) AS current_streak"),
        )
    )


def referee_stats(headers: DataFrame) -> DataFrame:
    """Compute game count, home-win share and average fouls per referee and season."""
    referee_columns = ["referee_1", "referee_2", "referee_3"]
    referees_expr = f"array_distinct(array({', '.join(f'upper(trim({column}))' for column in referee_columns)}))"
    return (
        get_decided_games(headers, [*referee_columns, "fouls_a", "fouls_b"])
        .selectExpr("*", f"explode({referees_expr}) AS referee")
        .filter("referee != ''")
        .groupBy("season_code", "referee")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("avg(int(score_a > score_b)) AS home_win_share"),
            F.expr("avg(fouls_a + fouls_b) AS average_fouls"),
        )
    )
