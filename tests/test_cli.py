"""End-to-end CLI tests, from landing files to reports."""

import inspect
import json

import pytest
from pyspark.sql import functions as F

from courtlake import schemas
from courtlake.cli import main
from courtlake.reports import REPORTS
from courtlake.runtime import unique_name
from tests.rows import (
    played_game_responses,
    frame,
    line,
    response,
    result,
    values,
    write_file,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*map(str, args), "--database", warehouse.database])


def land_json(landing_dir, lines):
    landing_dir.mkdir()
    (landing_dir / "responses.json").write_text("\n".join(lines))
    return landing_dir


def test_ingest_loads_json_lines_through_to_gold(run, warehouse, tmp_path, capsys):
    responses = [
        *played_game_responses(1, points=9),
        *played_game_responses(2, points=4),
        *played_game_responses(3, points=5),
    ]
    landing_dir = land_json(tmp_path / "landed", map(json.dumps, responses))
    run(
        "ingest",
        landing_dir,
        "--format=json",
        "--run-date=2026-01-15",
        "--start-code=2",
        "--gold",
    )
    assert "end_of_input" in capsys.readouterr().out
    actual = values(warehouse.player_stats.read(), "player_id", "points_average")
    assert actual == [("P1", 4.5), ("P2", 0.0)]
    run("recover")
    assert warehouse.box_scores.read().count() == 4


def test_ingest_fails_on_corrupt_file_instead_of_dropping_games(
    run, warehouse, tmp_path
):
    # The JSON record is intentionally truncated.
    landing_dir = land_json(tmp_path / "landed", ['{"season_code": "L2025", "game_co'])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        run("ingest", landing_dir, "--format=json", "--all-seasons")
    assert not warehouse.headers.exists()


def test_maintenance_and_report_commands_run_on_existing_tables(
    spark, run, warehouse, tmp_path
):
    def write_batch(name, *rows):
        return write_file(tmp_path / name, rows, schemas.BOX_SCORES_SCHEMA)

    warehouse.headers.write(
        frame(spark, [result(1, "OWL", "ELK", 2, 0)], schemas.HEADERS_SCHEMA)
    )
    warehouse.box_scores.write(frame(spark, [line(1, "A")], schemas.BOX_SCORES_SCHEMA))
    run("upsert", write_batch("corrections", line(1, "A", points=2)))
    assert values(warehouse.player_stats.read(), "points_average") == [2.0]
    run("append", write_batch("additions", line(2, "A")))
    for job in ("dedupe", "gold", "facts", "quarantine"):
        run(job)
    run("compact", "silver_box_score", "gold_team_game_facts", "--file-size=1")
    assert len(warehouse.box_scores.read().inputFiles()) == 1
    run("report", "team_standings", "--output", tmp_path / "standings")

    def read_table(name):
        return spark.table(f"{warehouse.database}.{name}")

    assert values(read_table("gold_player_stats"), "points_average") == [1.0]
    assert values(read_table("gold_team_game_facts"), "top_points") == [2, None]
    assert values(read_table("quarantined_box_score"), "rules") == [["points_sum"]]
    standings = spark.read.parquet(str(tmp_path / "standings"))
    assert values(standings, "place", "team_id") == [(1, "OWL"), (2, "ELK")]


def test_import_casts_external_tables_to_target_schema(spark, run, warehouse):
    source_db = unique_name("old")
    spark.sql(f"CREATE DATABASE {source_db}")
    with pytest.raises(ValueError, match="has no bronze, silver or gold"):
        run("import", source_db)

    rows = [
        line(1, "A", points=7),
        line(1, "A", points=7),
        line(1, "A", "L2024", points=None),
    ]
    schema_drift_exprs = {
        "points": "nvl(points, double('NaN'))",
        "assists": "'3'",
        "steals": "2.5D",
    }
    box_scores = frame(spark, rows, schemas.BOX_SCORES_SCHEMA)
    box_scores = box_scores.withColumns(
        {name: F.expr(sql) for name, sql in schema_drift_exprs.items()}
    )
    box_scores.write.saveAsTable(f"{source_db}.silver_box_score")
    documents = frame(
        spark, [response(1, "Header", None) | {"raw_json": "{}"}], schemas.BRONZE_SCHEMA
    )
    documents.write.saveAsTable(f"{source_db}.bronze_header")
    for _ in range(2):
        run("import", source_db)
        actual = values(warehouse.box_scores.read(), "points", "assists", "steals")
        assert actual == [(7, 3, None), (None, 3, None)]
        assert warehouse.read_bronze().collect() == documents.collect()

    run("gold", "--season-year=2025")
    assert values(warehouse.player_stats.read(), "season_code") == ["L2025"]


def test_stream_processes_all_available_files(run, warehouse, tmp_path):
    for code in (1, 2):
        write_file(
            tmp_path / "landed" / f"{code}.parquet",
            played_game_responses(code),
            schemas.RESPONSES_SCHEMA,
        )
    checkpoint_dir = tmp_path / "progress"
    run(
        "stream",
        "bronze",
        tmp_path / "landed",
        "--progress",
        checkpoint_dir,
        "--files-per-batch=1",
    )
    assert values(warehouse.bronze_history("Header").read(), "game_code") == [1, 2]
    assert (checkpoint_dir / "commits" / "1").exists()


def test_as_of_returns_point_in_time_box_scores(spark, run, tmp_path):
    responses = [
        *played_game_responses(1, points=2),
        *played_game_responses(1, points=4, day=3),
    ]
    run(
        "history",
        write_file(tmp_path / "landed.parquet", responses, schemas.RESPONSES_SCHEMA),
    )
    run("as-of", "20260102_000000", "--output", tmp_path / "past")
    assert values(spark.read.parquet(str(tmp_path / "past")), "points") == [0, 2]


def test_report_error_identifies_missing_input(run):
    with pytest.raises(ValueError, match="fetch_retry_report needs responses"):
        run("report", "fetch_retry_report")


@pytest.mark.parametrize("name", REPORTS)
def test_report_requires_only_inputs_provided_by_cli(name):
    cli_inputs = {
        "headers",
        "box_scores",
        "comparisons",
        "player_stats",
        "responses",
        "season_year",
    }
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    assert {p.name for p in parameters if p.default is p.empty} <= cli_inputs
