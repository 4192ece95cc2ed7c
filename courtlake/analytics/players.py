"""Player reports from the box scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.analytics.averages import regular_season
from courtlake.analytics.trusted import get_valid_player_rows
from courtlake.functions.arithmetic import safe_divide
from courtlake.functions.dates import season_year, seconds_played
from courtlake.functions.phases import REGULAR_SEASON
from courtlake.operators.lookup import Lookup, find_hot_keys
from courtlake.operators.sequences import ScanSpec, with_run_ids
from courtlake.schemas import PLAYER_SEASON_KEY, SHOTS

SHOT_COLUMNS = tuple(
    f"{shot}_{outcome}" for shot in SHOTS for outcome in ("made", "attempted")
)
DOUBLE_DOUBLE_STATS = ("points", "total_rebounds", "assists", "steals", "blocks_favour")
LEADER_STATS = ("points", "total_rebounds", "assists", "steals", "valuation")
SECONDS_PER_GAME = 40 * 60
FORM_GAMES = 5


def shooting_totals(box_scores: DataFrame) -> DataFrame:
    """Compute attempt-weighted shooting rates by player, season and stage (regular, other, all)."""
    stat_columns = ["points", *SHOT_COLUMNS]
    stage_expr = (
        f"explode(array(if(phase = '{REGULAR_SEASON}', 'regular', 'other'), 'all'))"
    )
    # A free throw counts as 0.44 of a shot attempt. Scale by 100 so the zero check is exact.
    attempts_expr = "100 * (two_points_attempted + three_points_attempted) + 44 * free_throws_attempted"
    return (
        get_valid_player_rows(box_scores, ["phase", *stat_columns])
        .dropna(subset=stat_columns)
        .withColumn("stage", F.expr(stage_expr))
        .groupBy(*PLAYER_SEASON_KEY, "stage")
        .agg(
            F.expr("count(*) AS games"),
            *(F.expr(f"sum({name}) AS {name}") for name in stat_columns),
        )
        .selectExpr(
            *PLAYER_SEASON_KEY,
            "stage",
            "games",
            "points",
            f"{safe_divide('two_points_made', 'two_points_attempted')} AS two_point_rate",
            f"{safe_divide('three_points_made', 'three_points_attempted')} AS three_point_rate",
            f"{safe_divide('free_throws_made', 'free_throws_attempted')} AS free_throw_rate",
            f"{safe_divide('100 * points', f'2 * ({attempts_expr})')} AS true_shooting",
        )
    )


def career_stats(box_scores: DataFrame) -> DataFrame:
    """Compute each player's career totals, double-doubles and best game across competitions."""
    double_digit_count = " + ".join(
        f"if({name} >= 10, 1, 0)" for name in DOUBLE_DOUBLE_STATS
    )
    total_exprs = {
        "games": "1",
        "starts": "int(is_starter = 1)",
        "points": "points",
        "rebounds": "total_rebounds",
        "assists": "assists",
        "double_doubles": f"int({double_digit_count} >= 2)",
    }
    best_game_expr = (
        "if(points IS NULL, NULL, struct(-points AS negated_points, game_id))"
    )
    # Pre-aggregate by player, season and team so the two distinct counts don't expand every row.
    season_team_totals = (
        get_valid_player_rows(
            box_scores, ["game_id", "team_id", "is_starter", *DOUBLE_DOUBLE_STATS]
        )
        .groupBy(*PLAYER_SEASON_KEY, "team_id")
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in total_exprs.items()),
            F.expr(f"min({best_game_expr}) AS best"),
        )
    )
    games_agg, starts_agg, *other_aggs = (
        F.expr(f"sum({name}) AS {name}") for name in total_exprs
    )
    return season_team_totals.groupBy("player_id").agg(
        games_agg,
        starts_agg,
        F.expr("count(DISTINCT season_code) AS seasons"),
        F.expr("count(DISTINCT team_id) AS teams"),
        *other_aggs,
        F.expr("-min(best).negated_points AS best_points"),
        F.expr("min(best).game_id AS best_game_id"),
    )


def per_40_minutes(box_scores: DataFrame) -> DataFrame:
    """Normalize player-season stats to 40 minutes so starters and bench players are comparable."""
    stat_columns = {
        "points": "points",
        "rebounds": "total_rebounds",
        "assists": "assists",
    }
    return (
        get_valid_player_rows(box_scores, ["minutes", *stat_columns.values()])
        .withColumn("seconds", seconds_played(F.col("minutes")))
        .dropna(subset=["seconds", *stat_columns.values()])
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(seconds) AS seconds_played"),
            *(
                F.expr(
                    safe_divide(f"sum({column}) * {SECONDS_PER_GAME}", "sum(seconds)")
                ).alias(f"{name}_per_40")
                for name, column in stat_columns.items()
            ),
        )
        .filter("seconds_played > 0")
    )


def leaders(box_scores: DataFrame, places: int = 10, min_games: int = 5) -> DataFrame:
    """Return the top regular-season averages per season and stat. Ties share a rank and are kept.

    Spark also applies the rank limit before the shuffle, so even for a large season only each
    task's top rows are shuffled for the final ranking.
    """
    stat_structs = ", ".join(
        f"struct('{stat}' AS stat, count({stat}) AS games, avg({stat}) AS per_game)"
        for stat in LEADER_STATS
    )
    rank_window = Window.partitionBy("season_code", "stat").orderBy(F.desc("per_game"))
    return (
        regular_season(get_valid_player_rows(box_scores, ["phase", *LEADER_STATS]))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(F.expr(f"array({stat_structs}) AS stats"))
        .selectExpr(*PLAYER_SEASON_KEY, "inline(stats)")
        .filter(F.col("games") >= min_games)
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= places)
        .select("season_code", "stat", "player_id", "games", "per_game", "place")
    )


def rolling_form(box_scores: DataFrame) -> DataFrame:
    """Compute five-game rolling averages and season-to-date scoring for each player and game."""
    scan_spec = ScanSpec(
        PLAYER_SEASON_KEY,
        order=["round", "game_player_id"],
        totals={
            "game_number": F.lit(1),
            "scored": F.col("points").cast("double"),
            "scored_games": F.col("points").isNotNull().cast("int"),
        },
        sliding={
            "points_last_5": F.avg("points"),
            "valuation_last_5": F.avg("valuation"),
        },
        reach=FORM_GAMES - 1,
    )
    player_rows = get_valid_player_rows(box_scores, ["round", "points", "valuation"])
    return scan_spec.apply(
        player_rows, _find_oversized_player_seasons(box_scores)
    ).selectExpr(
        "game_player_id",
        *PLAYER_SEASON_KEY,
        "int(game_number) AS game_number",
        *scan_spec.sliding,
        f"{safe_divide('scored', 'scored_games')} AS points_to_date",
    )


def season_change(box_scores: DataFrame) -> DataFrame:
    """Compute each player's year-over-year regular-season scoring change across competitions."""
    prior_year_window = (
        Window.partitionBy("player_id").orderBy("season_year").rangeBetween(-1, -1)
    )
    return (
        regular_season(get_valid_player_rows(box_scores, ["phase", "points"]))
        .withColumn("season_year", season_year("season_code"))
        .dropna(subset=["points", "season_year"])
        .groupBy("player_id", "season_year")
        .agg(F.expr("count(*) AS games"), F.expr("avg(points) AS points_per_game"))
        .withColumn(
            "previous_points_per_game", F.max("points_per_game").over(prior_year_window)
        )
        .withColumn(
            "points_change", F.expr("points_per_game - previous_points_per_game")
        )
    )


def team_stints(box_scores: DataFrame) -> DataFrame:
    """Return each player's continuous team stints per season, including games they did not play."""
    order_columns = ["round", "game_id", "team_id"]
    appearances = (
        box_scores.filter("player_id != '' AND team_id IS NOT NULL")
        .select(*PLAYER_SEASON_KEY, *order_columns)
        .distinct()
    )
    return (
        with_run_ids(
            appearances,
            PLAYER_SEASON_KEY,
            order_columns,
            "team_id",
            _find_oversized_player_seasons(box_scores),
        )
        .groupBy(*PLAYER_SEASON_KEY, F.col("run").cast("int").alias("stint"), "team_id")
        .agg(
            F.expr("min(round) AS first_round"),
            F.expr("max(round) AS last_round"),
            F.expr("count(*) AS games"),
            F.expr("max(previous) AS previous_team_id"),
        )
    )


def _find_oversized_player_seasons(box_scores: DataFrame) -> Lookup:
    """Find skewed player-season keys with too many rows for one task, such as placeholder ids."""
    return find_hot_keys(box_scores.filter("player_id != ''"), PLAYER_SEASON_KEY)
