"""Dry-run each batch job against a snapshot folder.

Each function copies the job's inputs into a scratch warehouse, runs the job there and returns
the resulting table contents or a summary of them. The snapshot is never modified.
"""

import logging
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.feed import flatten, seasons
from courtlake.feed.games import BODY_COLUMNS, parse_games
from courtlake.feed.watermarks import NEXT_GAME_CODE, get_season_watermarks
from courtlake.functions.dates import run_stamp_now
from courtlake.functions.ids import game_id
from courtlake.operators.frames import union_all
from courtlake.operators.lookup import Lookup
from courtlake.plans import compaction, history, ingest, seasons_to_load, silver
from courtlake.runtime import checkpoint, run_concurrently, staged
from courtlake.schemas import (
    BOXSCORE,
    GAME_KEY,
    HEADER,
    PLAYER_SEASON_KEY,
    PLAYER_STATS_SCHEMA,
)
from courtlake.sources.drills import InjectedFailure, FaultInjectingWarehouse
from courtlake.sources.snapshot import Snapshot
from courtlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default date for dry runs of scheduled jobs: the end of the 2025-26 season.
DEFAULT_RUN_DATE = date(2026, 6, 30)

_SILVER_COUNTS = ("header_rows", "box_score_rows", "comparison_rows")


def ingest_first_load(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    failure_limit: int = seasons.DEFAULT_FAILURE_LIMIT,
) -> DataFrame:
    """Load all seasons into an empty database and return each table's row count per game."""
    warehouse = Warehouse(spark, database) if database else Warehouse.scratch(spark)
    responses = Snapshot(spark, folder).responses
    ingest.load_all_seasons(warehouse, responses, failure_limit=failure_limit)
    # Every loaded document is in bronze, the failure table, or both.
    documents_df = union_all(
        [
            warehouse.read_bronze().selectExpr(*GAME_KEY, "false AS failed"),
            warehouse.failures.read().selectExpr(*GAME_KEY, "true AS failed"),
        ]
    )
    game_counts_df = documents_df.groupBy(*GAME_KEY).agg(
        F.expr("count_if(NOT failed) AS bronze_rows"),
        F.expr("count_if(failed) AS failed_documents"),
    )
    return (
        game_counts_df.withColumn("game_id", game_id(*GAME_KEY))
        .join(silver.count_rows_by_key(warehouse, ["game_id"]), "game_id", "left")
        .fillna(0, _SILVER_COUNTS)
        .select(*GAME_KEY, "bronze_rows", *_SILVER_COUNTS, "failed_documents", "points")
    )


def ingest_current_season(
    spark: SparkSession,
    folder: str,
    run_date: date = DEFAULT_RUN_DATE,
    start_code: int | None = None,
) -> DataFrame:
    """Resume the active seasons and return silver row counts and an `is_new` flag per game."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.import_silver(snapshot.silver)
    ingest.load_current_season(warehouse, snapshot.responses, run_date, start_code)
    keys = ["season_code", "game_id"]
    existing_df = union_all(df.select(*keys) for df in snapshot.silver.values())
    game_counts_df = silver.count_rows_by_key(warehouse, keys, earlier_rows=existing_df)
    current_season_df = seasons_to_load.filter_current_season(
        snapshot.responses, run_date
    )
    return (
        Lookup(current_season_df.select("season_code").distinct())
        .join(game_counts_df, ["season_code"], "left_semi")
        .selectExpr(*keys, *_SILVER_COUNTS, "points", "earlier_rows = 0 AS is_new")
    )


def ingest_requested_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the requested seasons from their start codes and count the new rows per season."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.import_silver(snapshot.silver)
    plan, counts_before_df = run_concurrently(
        spark,
        lambda: checkpoint(
            seasons_to_load.plan_requested_reloads(snapshot.requests, snapshot.headers)
        ),
        lambda: checkpoint(silver.count_rows_by_key(warehouse, ["season_code"])),
    )
    records_df = ingest.load(warehouse, snapshot.responses, plan)
    counts_after_df = silver.count_rows_by_key(warehouse, ["season_code"])
    return (
        plan.join(
            records_df.select("season_code", "game_code_counter"), "season_code", "left"
        )
        .join(counts_before_df.alias("before"), "season_code", "left")
        .join(counts_after_df.alias("after"), "season_code", "left")
        .selectExpr(
            "season_code",
            "request_id",
            "start_code",
            "game_code_counter AS last_game_code",
            *(
                f"zeroifnull(after.{name}) - zeroifnull(before.{name}) AS new_{name}"
                for name in _SILVER_COUNTS
            ),
        )
    )


def ingest_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restart a catch-up load after its first silver write and return silver counts per season."""
    snapshot = Snapshot(spark, folder)
    interrupted_warehouse = Warehouse.scratch(spark)
    interrupted_warehouse.import_silver(snapshot.silver)
    plan = seasons_to_load.plan_landed_seasons(
        snapshot.responses, interrupted_warehouse.headers.read()
    )
    with ingest.prepare(
        interrupted_warehouse, snapshot.responses, plan
    ) as interrupted_run:
        interrupted_run.write_box_scores()

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.database)
    ingest.load_all_seasons(restarted_warehouse, snapshot.responses)
    return (
        silver.count_rows_by_key(
            restarted_warehouse, ["season_code"], responses=snapshot.responses
        )
        .join(
            get_season_watermarks(restarted_warehouse.headers.read()),
            "season_code",
            "left",
        )
        .selectExpr(
            "season_code",
            *_SILVER_COUNTS,
            "points",
            f"{NEXT_GAME_CODE} AS next_game_code",
        )
    )


def quarantine_failed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every document, ignoring season stop points, and return the failure table."""
    failures_table = Warehouse.scratch(spark).failures
    games_df = parse_games(Snapshot(spark, folder).responses, with_values=False)
    failures_table.rebuild(flatten.get_failed_documents(games_df))
    return failures_table.read()


def season_run_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Write each season's JSON run record for a full load and return the counters."""
    outcomes_df = seasons.get_full_season_outcomes(Snapshot(spark, folder).responses)
    records_df = checkpoint(seasons.build_run_records(outcomes_df, run_stamp_now()))
    metadata_table = ingest.write_run_records(Warehouse.scratch(spark), records_df)
    return metadata_table.read().select("season_code", *seasons.RUN_COUNTERS)


def load_whole_box_scores_only(spark: SparkSession, folder: str) -> DataFrame:
    """Load only fully valid Boxscores and return row counts and any error location per document."""
    warehouse = Warehouse.scratch(spark)
    parsed_df = parse_games(Snapshot(spark, folder).responses, [HEADER, BOXSCORE])
    with staged(parsed_df.drop(*BODY_COLUMNS, "header", "comparison")) as games_df:
        box_scores_df = flatten.box_score_rows(games_df, whole_documents_only=True)
        rejected_df = flatten.get_failed_documents(games_df).filter(
            F.col("api") == BOXSCORE
        )
        validation_df, *_ = run_concurrently(
            spark,
            partial(checkpoint, flatten.get_box_score_validation_results(games_df)),
            partial(warehouse.box_scores.rebuild, box_scores_df),
            partial(warehouse.failures.rebuild, rejected_df),
        )
    loaded_counts_df = warehouse.box_scores.read().groupBy("game_id").count()
    return validation_df.join(loaded_counts_df, "game_id", "left").selectExpr(
        "game_id",
        "accepted",
        "zeroifnull(count) AS rows_loaded",
        "if(accepted, 0, readable_rows) AS rows_withheld",
        "fault_block",
        "fault_entry",
    )


def append_box_scores_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Append the batch and return the box-score table: the distinct union of old and new rows."""
    snapshot = Snapshot(spark, folder)
    table = Warehouse.scratch(spark).box_scores
    table.write(snapshot.box_scores)
    table.write(snapshot.box_score_batch)
    return table.read()


def upsert_box_scores_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batch by key and return the resulting box-score table."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.box_scores.overwrite(snapshot.box_scores)
    silver.upsert_box_scores(warehouse, snapshot.box_score_batch)
    return warehouse.box_scores.read()


def box_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history table and return every player row version with its validity interval."""
    warehouse = Warehouse.scratch(spark)
    history.publish_history(warehouse, Snapshot(spark, folder).responses)
    return history.history_table(warehouse).read()


def compact_silver_tables(
    spark: SparkSession,
    folder: str,
    file_bytes: int = compaction.TARGET_FILE_BYTES,
    num_batches: int = 3,
) -> DataFrame:
    """Load silver in `num_batches` batches, compact it and return a summary per table and game."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.scratch(spark)
    row_batch_id = F.pmod(F.hash("game_id"), F.lit(num_batches))

    def append_in_batches(table_name: str, df: DataFrame) -> None:
        for batch_id in range(num_batches):
            warehouse.silver[table_name].append(df.filter(row_batch_id == batch_id))

    run_concurrently(
        spark,
        *(partial(append_in_batches, *table) for table in snapshot.silver.items()),
    )
    for report in compaction.compact_tables(
        list(warehouse.silver.values()), file_bytes
    ).collect():
        log.info("compacted %s", report.asDict())
    return silver.summarise_silver_tables(warehouse)


def dedupe_silver_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate all three silver tables and return removed row counts per table and season."""
    warehouse = Warehouse.scratch(spark)
    warehouse.import_silver(Snapshot(spark, folder).silver, mode="overwrite")
    return silver.remove_repeats(warehouse)
