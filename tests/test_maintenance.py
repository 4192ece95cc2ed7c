"""Tests for table growth, compaction and recovery from interrupted rewrites."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from courtlake.plans.compaction import compact_tables
from courtlake.runtime import unique_name
from courtlake.schemas import BIGINT, STRING, schema
from courtlake.sources.bucketed import SIZE_TOLERANCE
from courtlake.sources.buckets import Scope
from courtlake.sources.drills import InjectedFailure, FaultInjectingWarehouse
from courtlake.sources.transactional import TransactionalTable
from courtlake.sources.warehouse import Warehouse, drop_scratch_warehouses
from tests.rows import values

KILOBYTE = 1024
SCHEMA = schema(season_code=STRING, game_id=STRING, points=BIGINT, noise=STRING)
KEY = ["season_code", "game_id"]
MANY_SEASONS = "concat('L', id % 500, '-2025')"


def games(spark, start, end, season=MANY_SEASONS, points=0):
    """Generate nearly incompressible rows of about 70 bytes each."""
    return spark.range(start, end, numPartitions=1).selectExpr(
        f"{season} AS season_code",
        "concat(season_code, '_', id) AS game_id",
        f"{points}L AS points",
        "sha2(string(id), 256) AS noise",
    )


def get_file_sizes(table):
    return {
        uri: Path(urlparse(uri).path).stat().st_size
        for uri in table.read().inputFiles()
    }


def count_rewritten_rows(table, correction_df):
    files_before = get_file_sizes(table)
    table.merge(correction_df, table.schema.names[:2])
    return table.spark.read.parquet(
        *get_file_sizes(table).keys() - files_before.keys()
    ).count()


@pytest.mark.parametrize(
    ("season", "key"),
    [(MANY_SEASONS, "game_id"), ("'E2025'", "game_id"), ("'E2025'", "player_id")],
)
def test_merge_rewrite_size_stays_bounded_as_table_grows(spark, season, key):
    rewritten_counts = []
    for row_count in (4000, 40_000):
        initial_df, correction_df = (
            df.withColumnRenamed("game_id", key)
            for df in (
                games(spark, 0, row_count, season),
                games(spark, 7, 8, season, points=1),
            )
        )
        table = Warehouse.scratch(spark, bucket_bytes=64 * KILOBYTE).table(
            "games", initial_df.schema
        )
        table.write(initial_df)
        rewritten_counts.append(count_rewritten_rows(table, correction_df))
        assert values(table.read(), "count(*)", "sum(points)") == [(row_count, 1)]
    assert max(rewritten_counts) * 70 < SIZE_TOLERANCE * 64 * KILOBYTE


@pytest.mark.parametrize(("dropped", "partitions"), [([], 4), (KEY, 1)])
def test_initial_load_sizes_partitions_from_rows_without_input_files(
    spark, dropped, partitions
):
    df = (
        games(spark, 0, 2000)
        .selectExpr(*KEY, "repeat('x', 800) AS noise")
        .drop(*dropped)
    )
    table = Warehouse.scratch(spark, bucket_bytes=64 * KILOBYTE).table(
        "games", df.schema
    )
    table.append(df)
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == partitions
    assert sorted(table.read().collect()) == sorted(df.collect())


def test_only_growing_year_is_repartitioned(spark):
    table = Warehouse.scratch(spark, bucket_bytes=32 * KILOBYTE).table("games", SCHEMA)
    table.write(games(spark, 0, 500, "'L2024'"))
    previous_year_files = get_file_sizes(table)
    for start in range(0, 3000, 600):
        table.write(games(spark, start, start + 700))
    assert previous_year_files.items() < get_file_sizes(table).items()
    assert table.read(2025).count() == 3100
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() > 4


@pytest.mark.parametrize("keeps_catalog", [True, False])
def test_restart_recovers_partition_lost_in_interrupted_rewrite(
    spark, tmp_path, keeps_catalog
):
    database = unique_name("db")
    location = str(tmp_path / "with space")
    failing_warehouse = FaultInjectingWarehouse(
        spark, database, f"{database}.games", location=location
    )
    table = failing_warehouse.table("games", SCHEMA)
    previous_year_df = games(spark, 0, 1, "'L2024'")
    table.append(games(spark, 0, 10).union(previous_year_df))
    correction_df = games(spark, 3, 4, points=5)
    with pytest.raises(InjectedFailure):
        table.replace(correction_df, KEY, Scope(correction_df.union(previous_year_df)))
    remaining_dirs = {
        path.name for path in Path(location, "games").iterdir() if path.is_dir()
    }
    assert remaining_dirs == {"_rewrites", "season_bucket=2024000000"}

    restarted_warehouse = Warehouse(
        spark, database if keeps_catalog else unique_name("db"), location
    )
    table = restarted_warehouse.table("games", SCHEMA)
    assert values(table.read(), "count(*)", "sum(points)") == [(10, 5)]
    assert (
        table.read_matching(Scope(correction_df), KEY).collect()
        == correction_df.collect()
    )
    table.append(games(spark, 10, 11))
    table.merge(games(spark, 3, 4, points=6), KEY)
    assert values(spark.table(table.name), "count(*)", "sum(points)") == [(11, 6)]
    assert values(table.read(), "count(*)", "sum(points)") == [(11, 6)]


def test_compaction_merges_and_splits_files_and_is_idempotent(spark, warehouse):
    table = warehouse.table("games", SCHEMA)
    table.append(games(spark, 0, 500, "'L2023'"))
    well_sized_files = get_file_sizes(table)
    table.append(games(spark, 0, 4000, "'L2024'"))
    for _ in range(4):
        table.append(games(spark, 0, 20))
    expected_rows = sorted(table.read().collect())

    (report,) = compact_tables([table], 50 * KILOBYTE).collect()
    compacted_files = get_file_sizes(table)
    assert (report.files_before, *report[3:]) == (
        6,
        len(compacted_files),
        sum(compacted_files.values()),
    )
    assert [
        sum(f"={year}" in uri for uri in compacted_files) for year in (2024, 2025)
    ] == [6, 1]
    assert (
        well_sized_files.items() < compacted_files.items()
        and max(compacted_files.values()) < 60 * KILOBYTE
    )
    assert (
        sorted(table.read().collect()) == expected_rows
        and table.read().schema == SCHEMA
    )
    compact_tables([table], 50 * KILOBYTE)
    assert get_file_sizes(table) == compacted_files


def test_interrupted_compaction_loses_no_rows(spark, warehouse):
    table = warehouse.table("games", SCHEMA)
    for _ in range(2):
        table.append(games(spark, 0, 20))
    failing_table = FaultInjectingWarehouse(
        spark, warehouse.database, table.name
    ).table("games", SCHEMA)
    with pytest.raises(InjectedFailure):
        compact_tables([failing_table])
    assert compact_tables([table]).first().files_after == 1
    assert spark.table(table.name).count() == 40


def test_transactional_table_uses_single_merge_statement(spark, warehouse):
    assert isinstance(warehouse.table("other", SCHEMA, "delta"), TransactionalTable)
    # Use Parquet in place of a connector: Spark resolves the full statement before rejecting it.
    table = TransactionalTable(spark, f"{warehouse.database}.games", SCHEMA, "parquet")
    table.create()
    with pytest.raises(
        Exception, match="not support.*MERGE INTO|MERGE INTO.* not supported"
    ):
        table.merge(games(spark, 0, 3), KEY)
    with pytest.raises(ValueError, match="tools of its format"):
        compact_tables([table])


def test_scratch_warehouses_can_be_dropped(spark, monkeypatch):
    untracked_warehouse = Warehouse.scratch(spark)
    monkeypatch.setattr("courtlake.sources.warehouse._scratch_databases", [])
    table = Warehouse.scratch(spark).table("games", SCHEMA)
    table.write(games(spark, 0, 1))
    (file_uri,) = get_file_sizes(table)
    drop_scratch_warehouses(spark)
    assert not Path(urlparse(file_uri).path).exists()
    assert spark.catalog.databaseExists(untracked_warehouse.database)
