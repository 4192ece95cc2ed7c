"""Silver table maintenance: upserts, deduplication and row count summaries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.frames import union_all
from courtlake.operators.lookup import Lookup
from courtlake.operators.versions import split_duplicate_candidates
from courtlake.runtime import checkpoint, run_concurrently
from courtlake.schemas import BOX_SCORES_SCHEMA
from courtlake.sources.table import Table
from courtlake.sources.warehouse import Warehouse


def rejected_box_scores_table(warehouse: Warehouse) -> Table:
    """Return the table of rows rejected by `upsert_box_scores`."""
    return warehouse.table("rejected_box_score", BOX_SCORES_SCHEMA)


def upsert_box_scores(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert `batch_df`, replacing all existing rows with a matching `game_player_id`.

    Appending would keep both the original and the corrected row, and gold would average both.
    Keys with conflicting rows in the batch are ambiguous, so their existing rows are left
    unchanged and their batch rows are written to the reject table.
    """
    keys = ["game_player_id"]
    batch_df = checkpoint(batch_df.distinct())
    conflicting_keys = Lookup(batch_df.groupBy(*keys).count().filter("count > 1"))
    rejected_df, accepted_df = (
        conflicting_keys.join(batch_df, keys, how) for how in ("left_semi", "left_anti")
    )
    run_concurrently(
        warehouse.spark,
        partial(rejected_box_scores_table(warehouse).append_distinct, rejected_df),
        partial(warehouse.box_scores.replace, accepted_df, keys, skip_unchanged=True),
    )


def remove_repeats(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the silver tables and return removed row counts per table and season."""
    counts_before_df = checkpoint(count_rows_per_game(warehouse, "rows_before"))
    run_concurrently(
        warehouse.spark, *(table.remove_repeats for table in warehouse.silver.values())
    )
    counts_after_df = count_rows_per_game(warehouse, "rows_after")
    return (
        counts_before_df.join(counts_after_df, ["table_name", "season_code", "game_id"])
        .groupBy("table_name", "season_code")
        .agg(
            F.expr("sum(rows_before) AS rows_before"),
            F.expr("sum(rows_after) AS rows_after"),
            F.expr("sum(rows_before - rows_after) AS rows_removed"),
            F.expr(
                "count(DISTINCT if(rows_after < rows_before, game_id, NULL)) AS games_affected"
            ),
        )
    )


def count_rows_per_game(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Return the row count per silver table, season and game in `count_column`."""
    combined_df = union_all(
        table.read().selectExpr(
            f"'{table_name}' AS table_name", "season_code", "game_id"
        )
        for table_name, table in warehouse.silver.items()
    )
    return combined_df.groupBy(*combined_df.columns).agg(
        F.count("*").alias(count_column)
    )


def summarise_silver_tables(warehouse: Warehouse) -> DataFrame:
    """Return `stored_rows`, `distinct_rows` and `points` (if present) per silver table and game."""
    game_keys = ["season_code", "game_id"]

    def build_summary_input(table_name: str, df: DataFrame) -> DataFrame:
        stored_df = df.selectExpr(
            *game_keys, "1 AS stored", *({"points"} & set(df.columns))
        )
        _, candidates_df = split_duplicate_candidates(df, df.columns)
        duplicate_counts_df = (
            candidates_df.groupBy(*df.columns)
            .count()
            .selectExpr(*game_keys, "count - 1 AS repeats")
        )
        return union_all([stored_df, duplicate_counts_df]).withColumn(
            "table_name", F.lit(table_name)
        )

    steps = (
        partial(build_summary_input, name, table.read())
        for name, table in warehouse.silver.items()
    )
    return (
        union_all(run_concurrently(warehouse.spark, *steps))
        .groupBy("table_name", *game_keys)
        .agg(
            F.expr("count(stored) AS stored_rows"),
            F.expr("count(stored) - zeroifnull(sum(repeats)) AS distinct_rows"),
            F.expr("sum(points) AS points"),
        )
    )


def count_rows_by_key(
    warehouse: Warehouse, keys: Sequence[str], **extra_dfs: DataFrame
) -> DataFrame:
    """Return `header_rows`, `box_score_rows`, `comparison_rows` and box-score `points` per key.

    Each DataFrame in `extra_dfs` adds a row count column named after its keyword argument.
    """
    source_dfs = {
        "header_rows": warehouse.headers.read().select(*keys),
        "box_score_rows": warehouse.box_scores.read().select(*keys, "points"),
        "comparison_rows": warehouse.comparisons.read().select(*keys),
        **{name: df.select(*keys) for name, df in extra_dfs.items()},
    }
    return (
        union_all(
            df.withColumn("source", F.lit(i))
            for i, df in enumerate(source_dfs.values())
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"count_if(source = {i}) AS {name}")
                for i, name in enumerate(source_dfs)
            ),
            F.expr("sum(points) AS points"),
        )
    )
