"""Tests for table writes, appends and merges."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from courtlake.runtime import unique_name
from courtlake.schemas import BIGINT, STRING, schema
from courtlake.sources.buckets import Scope
from courtlake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import frame

SCHEMA = schema(season_code=STRING, game_id=STRING, points=BIGINT)
KEY = ["season_code", "game_id"]

OLD_ROW = ("L2024", "g1", 1)
NEW_ROW = ("L2025", "g2", 2)
CORRECTED_ROW = ("L2025", "g2", None)


@pytest.fixture
def batch(spark):
    return lambda *rows: frame(
        spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("games", SCHEMA)


def assert_table_rows(table, *expected_rows):
    assert_same_rows(table.read().collect(), expected_rows)


def list_files_for_year(table, year=""):
    return {
        path for path in table.read().inputFiles() if f"season_bucket={year}" in path
    }


@pytest.mark.parametrize("mode", [None, "append", "overwrite", "error"])
def test_writing_none_or_empty_batch_is_noop(table, batch, mode):
    table.write(None, mode)
    table.write(batch(), mode)
    assert not table.exists()
    assert table.read().schema == SCHEMA
    table.write(batch(OLD_ROW), mode)
    table.write(batch(), mode)
    assert_table_rows(table, OLD_ROW)


def test_write_respects_explicit_save_modes(table, batch):
    table.write(batch(OLD_ROW))
    table.write(batch(NEW_ROW), "ignore")
    assert_table_rows(table, OLD_ROW)
    with pytest.raises(FileExistsError):
        table.write(batch(NEW_ROW), "error")
    with pytest.raises(ValueError, match="mode must be"):
        table.write(batch(NEW_ROW), "upsert")
    table.write(batch(NEW_ROW, NEW_ROW), "overwrite")
    assert_table_rows(table, NEW_ROW, NEW_ROW)


def test_default_write_also_deduplicates_seasons_outside_batch(table, batch):
    table.append(batch(OLD_ROW, OLD_ROW, NEW_ROW))
    table.write(batch(NEW_ROW, CORRECTED_ROW, CORRECTED_ROW))
    assert_table_rows(table, OLD_ROW, NEW_ROW, CORRECTED_ROW)


@pytest.mark.parametrize("free_of_repeats", [False, True])
def test_append_to_deduplicated_table_does_not_rewrite_files(
    table, batch, free_of_repeats
):
    null_key_row = (None, None, 3)
    table.write(batch(NEW_ROW, null_key_row))
    files_before = list_files_for_year(table)
    for _ in range(2):
        table.append_distinct(
            batch(OLD_ROW, NEW_ROW, CORRECTED_ROW, null_key_row),
            free_of_repeats=free_of_repeats,
        )
        assert_table_rows(table, OLD_ROW, NEW_ROW, CORRECTED_ROW, null_key_row)
    assert files_before < list_files_for_year(table)


def test_merge_upserts_without_rewriting_unaffected_files(table, batch):
    late_row = ("L2024", "g3", 3)
    table.write(batch(OLD_ROW, NEW_ROW))
    previous_year_files = list_files_for_year(table, 2024)
    table.merge(batch(CORRECTED_ROW, late_row), KEY)
    assert_table_rows(table, OLD_ROW, late_row, CORRECTED_ROW)
    assert previous_year_files < list_files_for_year(table, 2024)


def test_merge_does_not_match_null_keys(table, batch):
    null_key_row = ("L2025", None, 1)
    table.write(batch(null_key_row))
    table.merge(batch(null_key_row, null_key_row), KEY)
    assert_table_rows(table, null_key_row, null_key_row, null_key_row)
    table.write(batch(NEW_ROW))
    assert_table_rows(table, null_key_row, NEW_ROW)


def test_merge_rejects_duplicate_source_keys_before_writing(table, batch):
    table.write(batch(OLD_ROW))
    with pytest.raises(ValueError, match="several rows for .*g2"):
        table.merge(batch(NEW_ROW, CORRECTED_ROW), KEY)
    assert_table_rows(table, OLD_ROW)


def test_scoped_replace_deletes_rows_even_if_partition_becomes_empty(table, batch):
    table.write(batch(OLD_ROW, NEW_ROW))
    table.replace(batch(), KEY, Scope(batch(OLD_ROW)))
    assert_table_rows(table, NEW_ROW)


def test_replace_can_move_row_to_another_season(table, batch):
    moved_row = ("L2023", "g2", 2)
    table.write(batch(OLD_ROW, NEW_ROW))
    table.replace(batch(moved_row), ["game_id"])
    assert_table_rows(table, OLD_ROW, moved_row)


@pytest.mark.usefixtures("as_if_huge")
def test_random_writes_to_sharded_table_preserve_set_semantics(table, batch):
    keys = [
        (season, game)
        for season in ("A2024", "A2025", "B2025", "C2025", "?")
        for game in "xy"
    ]
    rng, expected = random.Random(0), set()
    for use_merge in (False, True, False, True, True):
        sampled_keys = rng.sample(keys, 4)
        rows = {(*key, rng.randrange(2)) for key in sampled_keys}
        if use_merge:
            table.merge(batch(*rows), KEY)
            expected = {row for row in expected if row[:2] not in sampled_keys}
        else:
            table.write(batch(*rows))
        expected |= rows
        assert_table_rows(table, *expected)


@pytest.mark.usefixtures("as_if_huge")
def test_merge_rewrites_only_affected_stripe_of_large_season(table, batch):
    season_rows = [("L2025", f"L2025_{code:03}", 0) for code in range(12)]
    table.write(batch(*season_rows))
    files_before = list_files_for_year(table)
    corrected_row = ("L2025", "L2025_011", 1)
    table.merge(batch(corrected_row), KEY)
    assert_table_rows(table, *season_rows[:-1], corrected_row)
    assert (len(files_before), len(files_before & list_files_for_year(table))) == (3, 2)
    assert (
        table.read_matching(Scope(batch(corrected_row)), ["season_code"]).count() == 12
    )


def test_read_matching_does_not_rescan_files_without_matching_keys(table, batch):
    table.append(batch(("L2025", "g1", 1)))
    unmatched_files = list_files_for_year(table)
    table.append(batch(NEW_ROW))
    matched_df = table.read_matching(Scope(batch(NEW_ROW)), KEY)
    for file in unmatched_files:
        # Corrupt the file so that any attempt to read it again fails.
        Path(urlparse(file).path).write_bytes(b"")
    assert matched_df.collect() == [NEW_ROW]


@pytest.mark.usefixtures("as_if_huge")
def test_sharded_table_can_be_reopened_without_catalog_entry(spark, batch, tmp_path):
    def open_table():
        return Warehouse(spark, unique_name("db"), str(tmp_path)).table("games", SCHEMA)

    rows = [(f"{competition}2025", "g", 1) for competition in "ABCDE"]
    open_table().write(batch(*rows))
    table = open_table()
    table.write(batch(rows[0], NEW_ROW))
    table.merge(batch(*rows, CORRECTED_ROW), KEY)
    assert_table_rows(table, *rows, CORRECTED_ROW)


def test_rejects_directory_written_by_another_system(spark, batch, tmp_path):
    batch(OLD_ROW).write.parquet(str(tmp_path / "games"))
    with pytest.raises(ValueError, match="wasn't written by this library"):
        Warehouse(spark, unique_name("db"), str(tmp_path)).table("games", SCHEMA)


def test_rejects_table_created_by_another_system(spark, table, batch):
    batch(OLD_ROW).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="wasn't created by this library"):
        table.append(batch(NEW_ROW))
    assert spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect() == []


def test_rejects_unsupported_file_format(warehouse):
    with pytest.raises(ValueError, match="file_format must be"):
        warehouse.table("games", SCHEMA, file_format="csv")


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="not a database name"):
        Warehouse(spark, "games LOCATION '/elsewhere'")
