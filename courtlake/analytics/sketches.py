"""Approximate aggregations using sketches, whose size is independent of a group's row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILE_STATS = ("points", "total_rebounds", "assists", "valuation")
PERCENTILES = (25, 50, 75, 90, 99)


def distinct_counts(box_scores: DataFrame) -> DataFrame:
    """Count rows and estimate distinct players and games per season, per year and overall.

    HyperLogLog sketches are built once per season and merged for the yearly and overall rollups,
    so a player who appears in several seasons is counted once in each rollup.
    """
    rollup_expr = (
        "stack(3, 'season', season_code, 'year', right(season_code, 4), 'all', 'all')"
    )
    return (
        box_scores.filter("player_id != ''")
        .groupBy("season_code")
        .agg(
            F.expr("count(*) AS box_score_rows"),
            F.expr(f"hll_sketch_agg(xxhash64(player_id), {HLL_PRECISION}) AS players"),
            F.expr(f"hll_sketch_agg(xxhash64(game_id), {HLL_PRECISION}) AS games"),
        )
        .selectExpr("*", f"{rollup_expr} AS (level, scope)")
        .groupBy("level", "scope")
        .agg(
            F.expr("sum(box_score_rows) AS box_score_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(players)) AS players"),
            F.expr("hll_sketch_estimate(hll_union_agg(games)) AS games"),
        )
    )


def stat_quantiles(
    box_scores: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of single-game values per season and stat."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    stat_structs = ", ".join(
        f"""struct(
            '{stat}' AS stat, count({stat}) AS value_count,
            percentile_approx({stat}, array({fractions}), {QUANTILE_ACCURACY}) AS estimate)"""
        for stat in QUANTILE_STATS
    )
    return (
        box_scores.filter("is_playing = 1")
        .groupBy("season_code")
        .agg(
            F.expr(f"array({stat_structs}) AS stats"),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .selectExpr("season_code", "percentile", "inline(stats)")
        .filter("value_count > 0")
        .selectExpr(
            "season_code",
            "stat",
            "value_count",
            "inline(arrays_zip(percentile, estimate))",
        )
        .select("season_code", "stat", "percentile", "value_count", "estimate")
    )
