"""Compare every query that has an exact result against its reference SQL, run in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from courtlake.definitions import build_definition_sql, has_definition
from tests.compare import assert_matches_sql
from tests.messy import generate_messy_tables
from tests.rows import write_snapshot

MODULES = [
    import_module(f"courtlake.{package}.queries")
    for package in ("feed", "plans", "quality", "analytics", "models", "streaming")
]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_definition(name)]
SIZE_DEPENDENT = [
    "ingest_requested_reload",
    "season_watermarks",
    "upsert_box_scores_by_key",
    "conflicting_box_score_rows",
    "player_rolling_form",
    "player_team_stints",
    "team_streaks",
    "teammate_pairs",
]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "messy": write_snapshot(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty")),
    }


def check(spark, name, folder):
    result = QUERIES[name](spark, folder)
    if has_definition(name):
        return assert_matches_sql(result, folder, build_definition_sql(name))
    return result.collect()


@pytest.fixture(scope="class")
def checks(request, spark, folders):
    """Run the class's selected checks concurrently, since no single query uses all cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, spark, case["name"], folders[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestQueries:
    @pytest.mark.parametrize("data", ["sample", "messy", "empty"])
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, checks, name, data):
        checks[name, data].result()

    @pytest.mark.parametrize("data", ["sample", "messy", "empty"])
    @pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
    def test_estimate_or_model_returns_no_nans(self, checks, name, data):
        rows = checks[name, data].result()
        assert all(value == value for row in rows for value in row)
        if data != "messy":
            assert bool(rows) == (data == "sample")


@pytest.mark.usefixtures("as_if_huge")
class TestRoutesForHugeTables:
    @pytest.mark.parametrize("data", ["messy"])
    @pytest.mark.parametrize("name", SIZE_DEPENDENT)
    def test_query_matches_reference_sql(self, checks, name, data):
        checks[name, data].result()
