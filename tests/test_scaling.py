"""Tests that jobs avoid unnecessary shuffling and buffering of wide rows. All data is synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from courtlake import schemas
from courtlake.operators import versions
from courtlake.plans import history, queries
from courtlake.plans.compaction import compact_tables
from courtlake.runtime import session_settings
from tests.rows import (
    boxscore_doc,
    entry,
    played_game_responses,
    frame,
    header_doc,
    line,
    response,
    values,
    write_snapshot,
)
from tests.work import measured

ROWS = 400
PADDING_BYTES = 10_000
TABLE_BYTES = ROWS * PADDING_BYTES


def incompressible_text(seed):
    """Return incompressible text, so shuffle bytes reflect how many times rows were shuffled."""
    return random.Random(seed).randbytes(PADDING_BYTES // 2).hex()


def make_wide_box_scores(codes=range(ROWS), **overrides):
    return [
        line(code, f"P{code % 5}", game=incompressible_text(code), **overrides)
        for code in codes
    ]


def make_wide_responses(points=2, **response_kwargs):
    for code in range(1, ROWS + 1):
        boxscore = boxscore_doc(
            [entry(Dorsal=incompressible_text(code), Points=points)]
        )
        yield response(code, "Header", header_doc(), **response_kwargs)
        yield response(code, "Boxscore", boxscore, **response_kwargs)


def test_compaction_shuffles_once_without_sorting(spark, warehouse):
    table = warehouse.box_scores
    for codes in (range(ROWS // 2), range(ROWS // 2, ROWS)):
        table.append(
            frame(spark, make_wide_box_scores(codes), schemas.BOX_SCORES_SCHEMA)
        )
    with measured(spark) as metrics:
        assert compact_tables([table]).first().files_after == 1
    assert 0.5 * TABLE_BYTES < metrics.shuffled < 1.5 * TABLE_BYTES
    with measured(spark) as metrics:
        table.append(
            frame(
                spark,
                make_wide_box_scores() + make_wide_box_scores(season="L2024"),
                schemas.BOX_SCORES_SCHEMA,
            )
        )
    assert metrics.memory < TABLE_BYTES
    assert values(table.read(), "count(*)") == [3 * ROWS]


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    first, second = (
        session_settings(spark, {"courtlake.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("courtlake.example", None) == "on"
    assert spark.conf.get("courtlake.example", None) is None


@pytest.mark.parametrize("hardship", [None, "collisions", "no broadcast"])
def test_deduplicate_removes_only_exact_duplicates(spark, monkeypatch, hardship):
    if hardship == "collisions":
        monkeypatch.setattr(
            versions, "fingerprint", lambda columns: F.xxhash64(*columns) % 2
        )
    if hardship == "no broadcast":
        monkeypatch.setattr("courtlake.operators.lookup.MAX_BROADCAST_BYTES", 0)
    df = spark.sql(
        "VALUES (1, 2), (1, 2), (1, 3), (5, NULL), (NULL, 5), (NULL, 5) AS t(a, b)"
    )
    deduplicated_df = versions.deduplicate(df)
    assert values(deduplicated_df, "a", "b") == [(1, 2), (1, 3), (5, None), (None, 5)]


def test_scheduled_load_shuffles_only_duplicates_in_imported_silver(spark, tmp_path):
    existing_rows = make_wide_box_scores() + make_wide_box_scores([1, 2])
    snapshot_dir = write_snapshot(
        tmp_path, box_scores=existing_rows, api_responses=played_game_responses(1)
    )
    with measured(spark) as metrics:
        games_df = queries.ingest_current_season(spark, snapshot_dir)
        assert values(games_df, "sum(box_score_rows)") == [ROWS + 2]
    assert metrics.shuffled < TABLE_BYTES / 4


def test_history_task_count_scales_with_document_size(spark, monkeypatch):
    monkeypatch.setattr(history, "BYTES_PER_TASK", TABLE_BYTES // 20)
    responses_df = frame(
        spark,
        [*make_wide_responses(), *make_wide_responses(points=4, day=2)],
        schemas.RESPONSES_SCHEMA,
    )
    history_df = history.build_box_score_history(responses_df).withColumn(
        "task", F.spark_partition_id()
    )
    ((row_count, points, task_count),) = values(
        history_df, "count(*)", "sum(points)", "count(DISTINCT task)"
    )
    assert (row_count, points) == (2 * ROWS, 6 * ROWS) and task_count >= 40


@pytest.mark.parametrize(("filter_words", "share_moved"), [(1024, 0.5), (1, 1.5)])
def test_upsert_above_broadcast_limit_shuffles_only_candidate_matches(
    spark, tmp_path, monkeypatch, filter_words, share_moved
):
    monkeypatch.setattr("courtlake.operators.lookup.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("courtlake.sources.buckets.MAX_FILTER_WORDS", filter_words)
    batch = make_wide_box_scores(range(ROWS - 15, ROWS + 5), points=1)
    snapshot_dir = write_snapshot(
        tmp_path, box_scores=make_wide_box_scores(), box_score_batch=batch
    )
    with measured(spark) as metrics:
        upserted_df = queries.upsert_box_scores_by_key(spark, snapshot_dir)
        assert values(upserted_df, "count(*)", "sum(points)") == [(ROWS + 5, 20)]
    assert metrics.shuffled < share_moved * TABLE_BYTES


def test_requested_reload_does_not_shuffle_other_games(spark, tmp_path):
    request = {
        "request_id": 1,
        "competition": "L",
        "requested_at": datetime(2026, 1, 5),
    }
    request |= {"season_codes": ["L2025"], "game_code_start": 1}
    snapshot_dir = write_snapshot(
        tmp_path,
        box_scores=make_wide_box_scores(),
        api_responses=played_game_responses(1),
        ingest_requests=[request],
    )
    with measured(spark) as metrics:
        assert values(
            queries.ingest_requested_reload(spark, snapshot_dir), "new_box_score_rows"
        ) == [2]
    assert metrics.shuffled < TABLE_BYTES / 4


def test_deduplication_shuffles_only_duplicates(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path, box_scores=make_wide_box_scores() + make_wide_box_scores([1, 1, 2])
    )
    with measured(spark) as metrics:
        report_df = queries.dedupe_silver_tables(spark, snapshot_dir)
        assert values(report_df, "rows_after", "rows_removed", "games_affected") == [
            (ROWS, 3, 2)
        ]
    assert metrics.shuffled < TABLE_BYTES / 4


def test_restarted_load_does_not_shuffle_earlier_games(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path,
        box_scores=make_wide_box_scores(),
        api_responses=played_game_responses(1),
    )
    with measured(spark) as metrics:
        seasons_df = queries.ingest_restart_after_stop(spark, snapshot_dir)
        assert values(seasons_df, "header_rows", "box_score_rows") == [(1, ROWS + 2)]
    assert metrics.shuffled < TABLE_BYTES / 4
