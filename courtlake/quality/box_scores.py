"""Box score quality checks: validation rules, conflicting versions and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.analytics.trusted import (
    explode_by_team,
    get_decided_games,
    aggregate_team_points,
)
from courtlake.operators.lookup import Lookup
from courtlake.operators.versions import (
    distinct_rows,
    deduplicate_with_conflict_check,
    get_consistent_records,
)
from courtlake.schemas import COUNT_COLUMNS, SHOTS, UNIT_COLUMNS, UNIT_STATS, UNITS
from courtlake.sources.table import Table
from courtlake.sources.warehouse import Warehouse

_NON_NEGATIVE_COLUMNS = [
    name for name in COUNT_COLUMNS if name not in ("valuation", "plus_minus")
]

# Violation predicate for each rule. Sums use doubles so that extreme values can't overflow.
RULES = {
    "negative_count": f"least({', '.join(_NON_NEGATIVE_COLUMNS)}) < 0",
    "made_over_attempted": " OR ".join(
        f"{shot}_made > {shot}_attempted" for shot in SHOTS
    ),
    "points_sum": "points != 2D * two_points_made + 3D * three_points_made + free_throws_made",
    "rebounds_sum": "total_rebounds != double(offensive_rebounds) + defensive_rebounds",
}


def violates_any_rule() -> Column:
    """Return whether a box score row violates any rule. Null comparisons are not violations."""
    return F.expr(f"({' OR '.join(RULES.values())}) IS TRUE")


def quarantine_invalid_rows(warehouse: Warehouse, box_scores: DataFrame) -> Table:
    """Rebuild the quarantine table with distinct invalid rows and the `rules` they violate."""
    violations = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    invalid_rows = (
        box_scores.filter(violates_any_rule())
        .distinct()
        .withColumn("rules", F.expr(f"array_compact(array({violations}))"))
    )
    table = warehouse.table("quarantined_box_score", invalid_rows.schema)
    table.rebuild(invalid_rows)
    return table


def count_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count quarantined rows per `game_player_id` and violated rule."""
    return (
        invalid_rows.selectExpr("game_player_id", "explode(rules) AS rule")
        .groupBy("game_player_id", "rule")
        .agg(F.expr("count(*) AS bad_rows"))
    )


def conflicts(box_scores: DataFrame) -> DataFrame:
    """Return each `game_player_id` with conflicting versions and the columns that differ.

    Conflicting keys are detected from fingerprints first, so only their rows are shuffled in full.
    """
    key = "game_player_id"
    conflicting_keys = Lookup(
        deduplicate_with_conflict_check(box_scores, [key])
        .filter("NOT agreed")
        .select(key)
    )
    diff_exprs = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in box_scores.columns
        if name != key
    )
    return (
        conflicting_keys.join(box_scores, [key], "left_semi")
        .distinct()
        .groupBy(key)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr(f"concat_ws(',', {diff_exprs}) AS differing_columns"),
            F.expr("min(points) AS min_points"),
            F.expr("max(points) AS max_points"),
        )
    )


def score_mismatches(headers: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return teams in decided games whose summed player points differ from the final score."""
    return (
        explode_by_team(get_decided_games(headers), header_score="score_{own}")
        .join(aggregate_team_points(box_scores), ["game_id", "team_id"], "left")
        .filter("NOT player_points <=> header_score")
        .selectExpr(
            "game_id",
            "side",
            "team_id",
            "header_score",
            "zeroifnull(player_rows) AS player_rows",
            "player_points",
            "player_points - header_score AS difference",
        )
    )


def comparison_mismatches(
    headers: DataFrame, comparisons: DataFrame, box_scores: DataFrame
) -> DataFrame:
    """Return `reported` starter and bench totals that differ from the `summed` box score rows."""
    unit_key = ["game_id", "team_id", "unit"]
    unit_totals = (
        distinct_rows(box_scores, ["game_id", "team_id", "is_starter", *UNIT_STATS])
        .withColumn("unit", F.expr("if(is_starter = 1, 'starters', 'bench')"))
        .groupBy(*unit_key)
        .agg(F.array(*(F.sum(stat) for stat in UNIT_STATS)).alias("summed"))
    )

    def build_reported_sql(unit: str) -> str:
        stat_columns = ", ".join(f"{stat}_{unit}_{{own}}" for stat in UNIT_STATS)
        return f"struct('{unit}' AS unit, array({stat_columns}) AS reported)"

    games = get_consistent_records(headers, "game_id", ["team_id_a", "team_id_b"]).join(
        get_consistent_records(comparisons, "game_id", UNIT_COLUMNS), "game_id"
    )
    return (
        explode_by_team(
            games, units=f"array({', '.join(map(build_reported_sql, UNITS))})"
        )
        .selectExpr("game_id", "side", "team_id", "inline(units)")
        .join(unit_totals, unit_key)
        .withColumn("stat", F.lit(list(UNIT_STATS)))
        .selectExpr(
            "game_id", "side", "unit", "inline(arrays_zip(stat, reported, summed))"
        )
        .filter("reported != summed")
    )
