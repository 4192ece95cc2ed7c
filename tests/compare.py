"""Helpers to compare Spark and DuckDB results, ignoring row order, and inspect query plans."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(snapshot_dir):
    """Open a DuckDB connection with a view for each table in a snapshot directory."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result, snapshot_dir, sql):
    """Assert that column names, types and rows match the DuckDB query, within float tolerance."""
    with connect_duckdb(snapshot_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        equal = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert equal, f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
