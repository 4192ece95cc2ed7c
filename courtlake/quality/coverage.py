"""Completeness checks for silver tables: gaps in game codes and partially loaded games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.feed.seasons import FIRST_GAME_CODE, code_block
from courtlake.functions.ids import extract_game_code
from courtlake.operators.frames import union_all
from courtlake.operators.versions import fingerprint
from courtlake.operators.windows import max_aggregate, with_preceding_aggregates
from courtlake.runtime import checkpoint
from courtlake.schemas import GAME_KEY, HEADER, STATUS_OK


def missing_ranges(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return code ranges with no header below each season's watermark, with landed game counts.

    Stored and landed codes are grouped by the preceding stored code. This avoids both exploding
    gaps into individual codes and a range join.
    """
    stored = headers.select(
        "season_code", extract_game_code("game_id").alias("game_code")
    )
    landed = responses.filter(
        (F.col("api") == HEADER) & (F.col("status_code") == STATUS_OK)
    )
    codes = (
        union_all(
            [
                stored.selectExpr("*", "game_code AS stored_code"),
                landed.select(*GAME_KEY),
            ]
        )
        .filter(F.col("game_code") >= FIRST_GAME_CODE)
        .groupBy(*GAME_KEY)
        .agg(F.expr("max(stored_code) AS stored_code"))
    )
    with_previous = with_preceding_aggregates(
        checkpoint(codes),
        ["season_code"],
        code_block(),
        "game_code",
        anchor=max_aggregate("stored_code"),
    )
    return (
        with_previous.withColumn(
            "first_code", F.expr(f"coalesce(anchor + 1, {FIRST_GAME_CODE})")
        )
        .groupBy("season_code", "first_code")
        .agg(
            F.expr("max(stored_code) - 1 AS last_code"),
            F.expr("max(stored_code) - first_code AS missing_games"),
            F.expr("count_if(stored_code IS NULL) AS landed_games"),
        )
        .filter("missing_games > 0")
    )


def incomplete_games(
    headers: DataFrame, box_scores: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Return games missing a header, a comparison or a box score with exactly two teams."""
    game_key = ["season_code", "game_id"]
    tables = {
        "header_rows": headers,
        "box_score_rows": box_scores,
        "comparison_rows": comparisons,
    }
    versions = union_all(
        df.select(
            *game_key,
            *(["team_id"] if df is box_scores else []),
            F.lit(source_index).alias("source"),
            fingerprint(df.columns).alias("version"),
        )
        for source_index, df in enumerate(tables.values())
    )
    return (
        versions.distinct()
        .groupBy(*game_key)
        .agg(
            *(
                F.expr(f"count_if(source = {i}) AS {name}")
                for i, name in enumerate(tables)
            ),
            F.expr("count(DISTINCT team_id) AS box_score_teams"),
        )
        .filter("header_rows = 0 OR comparison_rows = 0 OR box_score_teams != 2")
    )
