"""Tests for reapplying corrections and merges. All rows are synthetic."""

import pytest

from courtlake import schemas
from courtlake.plans import silver
from courtlake.sources.drills import InjectedFailure, FaultInjectingWarehouse
from tests.rows import frame, line, values
from tests.work import measured

ROWS = 200


def lines(spark, rows):
    return frame(spark, rows, schemas.BOX_SCORES_SCHEMA)


def test_restart_completes_interrupted_rewrite_without_rewriting_again(
    spark, warehouse
):
    table = warehouse.box_scores
    table.overwrite(lines(spark, [line(code, "P1") for code in range(ROWS)]))
    batch_df = lines(spark, [line(7, "P1", points=3)])
    with pytest.raises(InjectedFailure):
        silver.upsert_box_scores(
            FaultInjectingWarehouse(spark, warehouse.database, table.name), batch_df
        )
    with measured(spark) as metrics:
        silver.upsert_box_scores(warehouse, batch_df)
    # One scan commits the interrupted run's rows; the other detects the batch is already applied.
    assert (metrics.rows_read // ROWS, metrics.rows_written) == (2, ROWS)
    assert values(spark.table(table.name), "count(*)", "sum(points)") == [(ROWS, 3)]


def test_upsert_detects_changes_with_duplicates_nulls_and_partition_moves(
    spark, warehouse
):
    duplicate = line(1, "P1", "L2019")
    unchanged = line(1, "P1", "L2020", points=None)
    null_key_row = line(1, "P1", "L2021", game_player_id=None)
    moved_row = line(1, "P1", "L2022")

    def make_stat_rows(first_value, second_value):
        return [
            line(1, "P1", "L2024", points=first_value, assists=second_value),
            line(1, "P1", "L2025", points=first_value),
            line(1, "P2", "L2025", points=second_value),
        ]

    existing_rows = [
        duplicate,
        duplicate,
        duplicate,
        unchanged,
        null_key_row,
        moved_row,
        *make_stat_rows(5, None),
    ]
    batch = [
        duplicate,
        unchanged,
        null_key_row,
        moved_row | {"season_code": None},
        *make_stat_rows(None, 5),
    ]
    warehouse.box_scores.overwrite(lines(spark, existing_rows))
    silver.upsert_box_scores(warehouse, lines(spark, []))
    silver.upsert_box_scores(warehouse, lines(spark, batch + batch))
    columns = schemas.BOX_SCORES_SCHEMA.names
    expected_df = lines(spark, [*batch, null_key_row])
    assert values(warehouse.box_scores.read(), *columns) == values(
        expected_df, *columns
    )
