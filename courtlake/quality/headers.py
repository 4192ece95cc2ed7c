"""Game header quality checks: invalid dates, conflicting scores and unreported overtime."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.analytics.trusted import get_decided_games, aggregate_team_points
from courtlake.functions.dates import (
    try_parse_date,
    season_suffix,
    season_year_at,
    seconds_played,
)
from courtlake.operators.lookup import Lookup
from courtlake.operators.versions import deduplicate_with_conflict_check
from courtlake.schemas import QUARTERS, SIDES

REGULATION_SECONDS = 40 * 60
OVERTIME_SECONDS = 5 * 60


def date_problems(headers: DataFrame) -> DataFrame:
    """Return games whose date is invalid (`bad_date`) or outside their season (`wrong_season`)."""
    in_other_season = F.col("date_season").cast("string") != season_suffix(
        "season_code"
    )
    problem = F.when(F.isnull("game_date"), "bad_date").when(
        in_other_season, "wrong_season"
    )
    return (
        headers.select("season_code", "game_id", "date")
        .withColumn("game_date", try_parse_date(F.col("date")))
        .withColumn("date_season", season_year_at("game_date"))
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .distinct()
    )


def disputed_scores(headers: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Resolve the final score of each game with conflicting header `versions`.

    Silver doesn't record which version is newer, so reports exclude these games. `evidence`
    names the first rule that yields a unique score, or is `unsettled` if none does:

    1. `agreed`: all versions with a score have the same one.
    2. `box_score`: the score matches the summed player points of both teams.
    3. `game_clock`: the score has the latest `game_time`; the others are in-game snapshots.
    """
    conflicting_keys = Lookup(
        deduplicate_with_conflict_check(headers, ["game_id"])
        .filter("NOT agreed")
        .select("game_id")
    )
    versions = (
        conflicting_keys.join(headers, ["game_id"], "left_semi")
        .distinct()
        .withColumn("clock", seconds_played(F.col("game_time")))
    )
    totals = aggregate_team_points(
        conflicting_keys.join(box_scores, ["game_id"], "left_semi")
    )
    for side in SIDES:
        keys = ["game_id", f"team_id_{side}"]
        points = totals.select("game_id", "team_id", "player_points").toDF(
            *keys, f"points_{side}"
        )
        versions = Lookup(points).join(versions, keys, "left")

    def build_unique_score_sql(condition: str, rank: str = "0") -> str:
        """Build SQL for the score of the top-ranked matching versions, or null if they differ."""
        filter_clause = f"FILTER (WHERE score_a IS NOT NULL AND score_b IS NOT NULL AND {condition})"
        max_score = (
            f"max_by((score_a, score_b), ({rank}, score_a, score_b)) {filter_clause}"
        )
        min_score = (
            f"min_by((score_a, score_b), (-{rank}, score_a, score_b)) {filter_clause}"
        )
        return f"if({max_score} = {min_score}, {max_score}, NULL)"

    rules = {
        "agreed": build_unique_score_sql("true"),
        "box_score": build_unique_score_sql(
            "score_a = points_a AND score_b = points_b"
        ),
        "game_clock": build_unique_score_sql("clock IS NOT NULL", rank="clock"),
    }
    evidence = " ".join(f"WHEN {name} IS NOT NULL THEN '{name}'" for name in rules)
    return (
        versions.groupBy("game_id")
        .agg(
            F.expr("count(*) AS versions"),
            *(F.expr(f"{sql} AS {name}") for name, sql in rules.items()),
        )
        .withColumn("score", F.coalesce(*rules))
        .selectExpr(
            "game_id",
            "versions",
            "score.*",
            f"CASE {evidence} ELSE 'unsettled' END AS evidence",
        )
    )


def overtime_scoring(headers: DataFrame) -> DataFrame:
    """Derive overtime periods and points for decided games, since the feed omits them.

    Overtime points are the final score minus the four quarter scores. Every five minutes of
    `game_time` beyond forty counts as one period. Games with a score difference or extra time
    are returned. A game is `consistent` if it has a positive whole number of periods, was tied
    after regulation and has no negative overtime points.
    """
    quarters = {side: [f"score_quarter_{q}_{side}" for q in QUARTERS] for side in SIDES}
    score_columns = [name for names in quarters.values() for name in names]
    periods = f"""
        CASE WHEN extra_seconds >= 0 AND extra_seconds % {OVERTIME_SECONDS} = 0
            THEN int(extra_seconds DIV {OVERTIME_SECONDS})
        END"""
    is_consistent = """(
        periods > 0 AND regulation_a = regulation_b AND overtime_a >= 0 AND overtime_b >= 0)"""
    return (
        get_decided_games(headers, ["game_time", *score_columns])
        .dropna(subset=score_columns)
        .withColumn(
            "extra_seconds", seconds_played(F.col("game_time")) - REGULATION_SECONDS
        )
        .selectExpr(
            "*", *(f"{' + '.join(quarters[s])} AS regulation_{s}" for s in SIDES)
        )
        .filter(
            "extra_seconds > 0 OR score_a != regulation_a OR score_b != regulation_b"
        )
        .selectExpr(
            "game_id",
            "season_code",
            f"{periods} AS periods",
            *(f"regulation_{side}" for side in SIDES),
            *(f"score_{side} - regulation_{side} AS overtime_{side}" for side in SIDES),
        )
        .withColumn("consistent", F.expr(f"{is_consistent} IS TRUE"))
    )
