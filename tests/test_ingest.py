"""Tests for the ingest job and silver table maintenance. Malformed bodies are synthetic."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from courtlake import schemas
from courtlake.plans import ingest, silver
from courtlake.sources.files import read_responses
from courtlake.sources.warehouse import Warehouse
from tests.rows import (
    boxscore_doc,
    entry,
    played_game_responses,
    frame,
    line,
    response,
    unplayed_game_responses,
    values,
    write_file,
)

RUN_DATE = date(2026, 6, 30)


@pytest.fixture
def landed(spark):
    return lambda *responses: frame(spark, responses, schemas.RESPONSES_SCHEMA)


def rows_per_game(warehouse):
    row_counts = silver.count_rows_by_key(warehouse, ["game_id"])
    return values(
        row_counts, "game_id", "header_rows", "box_score_rows", "comparison_rows"
    )


def table_names(warehouse):
    return values(
        warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}"), "tableName"
    )


def test_initial_load_populates_tables_until_failure_limit(warehouse, landed):
    responses = landed(
        *played_game_responses(1, "CUP"),
        *unplayed_game_responses(2),
        *played_game_responses(3),
    )
    ingest.load_all_seasons(warehouse, responses, failure_limit=2)

    assert table_names(warehouse) == [
        "bronze_boxscore",
        "bronze_comparison",
        "bronze_header",
        "failed_documents",
        "run_metadata",
        "silver_box_score",
        "silver_comparison",
        "silver_header",
    ]
    assert rows_per_game(warehouse) == [("L2025_001", 1, 2, 1)]
    assert values(warehouse.read_bronze(), "game_code") == [1, 1, 1]
    assert (
        values(warehouse.failures.read(), "game_code", "status_code") == [(2, 200)] * 3
    )
    (metadata_uri,) = warehouse.spark.table(
        f"{warehouse.database}.run_metadata"
    ).inputFiles()
    run_metadata = json.loads(Path(urlparse(metadata_uri).path).read_text())
    assert run_metadata["stop_reason"] == "failure_limit"
    assert run_metadata["unknown_phases"] == [
        {"label": "Cup", "games": 1, "game_codes": "1"}
    ]


def test_empty_tables_are_not_created(warehouse, landed):
    ingest.load_all_seasons(warehouse, landed(played_game_responses(1)[0]))
    assert table_names(warehouse) == ["bronze_header", "run_metadata", "silver_header"]


def test_partially_parsed_box_score_can_be_excluded(warehouse, landed):
    partially_valid = response(1, "Boxscore", boxscore_doc([entry("A"), entry(None)]))
    options = ingest.IngestOptions(whole_box_scores_only=True)
    ingest.load_all_seasons(
        warehouse, landed(played_game_responses(1)[0], partially_valid), options=options
    )
    assert rows_per_game(warehouse) == [("L2025_001", 1, 0, 0)]
    assert values(warehouse.failures.read(), "api", "reason") == [
        ("Boxscore", "bad_shape")
    ]


def test_incremental_load_resumes_from_watermark_and_only_reload_backfills(
    warehouse, landed
):
    initial_batch = [
        *played_game_responses(1),
        *unplayed_game_responses(2),
        *played_game_responses(3),
    ]
    ingest.load_current_season(warehouse, landed(*initial_batch), RUN_DATE)
    corrections = played_game_responses(1, points=4, day=2)
    prior_season = played_game_responses(1, season="L2024")
    responses = landed(
        *initial_batch,
        *corrections,
        *played_game_responses(2, day=2),
        *played_game_responses(4),
        *prior_season,
    )

    run_metadata = ingest.load_current_season(warehouse, responses, RUN_DATE)
    assert values(run_metadata, "season_code", "game_code_start", "total_games") == [
        ("L2025", 4, 1)
    ]
    assert rows_per_game(warehouse) == [
        (f"L2025_00{code}", 1, 2, 1) for code in (1, 3, 4)
    ]

    ingest.load_seasons(warehouse, responses, ["L2025", "L2024"], start_code=1)
    assert rows_per_game(warehouse) == [
        ("L2024_001", 1, 2, 1),
        ("L2025_001", 1, 3, 1),
        *((f"L2025_00{code}", 1, 2, 1) for code in (2, 3, 4)),
    ]
    assert warehouse.failures.read().count() == 0
    bronze_box_scores = (
        warehouse.bronze("Boxscore").read().filter("season_code = 'L2025'")
    )
    assert values(bronze_box_scores, "game_code") == [1, 1, 2, 3, 4]


def test_incremental_load_skips_bodies_in_files_without_new_games(
    spark, warehouse, tmp_path
):
    old_path = Path(
        write_file(
            tmp_path / "old.parquet", played_game_responses(1), schemas.RESPONSES_SCHEMA
        )
    )
    ingest.load_current_season(
        warehouse, read_responses(spark, str(tmp_path)), RUN_DATE
    )
    # Corrupt the old file's body column so that any attempt to reread it fails.
    body_chunk = (
        pq.read_metadata(old_path)
        .row_group(0)
        .column(schemas.RESPONSES_SCHEMA.names.index("body"))
    )
    with old_path.open("r+b") as file:
        file.seek(body_chunk.dictionary_page_offset)
        file.write(bytes(body_chunk.total_compressed_size))
    write_file(
        tmp_path / "new.parquet", played_game_responses(2), schemas.RESPONSES_SCHEMA
    )
    ingest.load_current_season(
        warehouse, read_responses(spark, str(tmp_path)), RUN_DATE
    )
    assert rows_per_game(warehouse) == [("L2025_001", 1, 2, 1), ("L2025_002", 1, 2, 1)]


@pytest.mark.parametrize(
    "write", ["write_box_scores", "write_comparisons", "write_headers"]
)
def test_rerun_recovers_from_any_failed_silver_write(
    spark, warehouse, landed, monkeypatch, write
):
    def raise_storage_error(_run):
        raise ConnectionError("storage went away")

    responses = landed(*played_game_responses(1), *played_game_responses(2))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ingest.IngestRun, write, raise_storage_error)
        ingest.load_all_seasons(warehouse, responses)
    assert not warehouse.headers.exists()

    restarted_warehouse = Warehouse(spark, warehouse.database)
    ingest.load_all_seasons(restarted_warehouse, responses)
    assert rows_per_game(restarted_warehouse) == [
        ("L2025_001", 1, 2, 1),
        ("L2025_002", 1, 2, 1),
    ]
    assert restarted_warehouse.read_bronze().count() == 6


def test_upsert_replaces_by_key_and_rejects_conflicting_rows(spark, warehouse):
    def make_box_scores(*scores):
        return frame(
            spark,
            [line(1, player_id, points=points) for player_id, points in scores],
            schemas.BOX_SCORES_SCHEMA,
        )

    warehouse.box_scores.overwrite(
        make_box_scores(("A", 1), ("A", 2), ("B", 3), ("C", 4), ("C", 4))
    )
    for _ in range(2):
        silver.upsert_box_scores(
            warehouse, make_box_scores(("A", 9), ("A", 9), ("B", 7), ("B", 8), ("D", 5))
        )
        actual = values(warehouse.box_scores.read(), "player_id", "points")
        assert actual == [("A", 9), ("B", 3), ("C", 4), ("C", 4), ("D", 5)]
        assert values(silver.rejected_box_scores_table(warehouse).read(), "points") == [
            7,
            8,
        ]


def test_deduplication_is_idempotent_and_keeps_distinct_versions(spark, warehouse):
    rows = [*[line(1, "A")] * 3, line(1, "A", points=None), line(2, "A")]
    warehouse.box_scores.overwrite(frame(spark, rows, schemas.BOX_SCORES_SCHEMA))
    assert silver.remove_repeats(warehouse).collect() == [
        ("box_scores", "L2025", 5, 3, 2, 1)
    ]
    assert silver.remove_repeats(warehouse).collect() == [
        ("box_scores", "L2025", 3, 3, 0, 0)
    ]
    assert warehouse.box_scores.read().schema == schemas.BOX_SCORES_SCHEMA
