"""Tests for physical plan properties that results and timings on small datasets can't reveal."""

import re
from datetime import date

import pytest

from courtlake.analytics import queries as analytics
from courtlake.feed import flatten
from courtlake.feed import queries as feed
from courtlake.feed.games import parse_games
from courtlake.plans.seasons_to_load import filter_current_season
from courtlake.reports import REPORTS, run_report
from courtlake.schemas import APIS
from courtlake.sources.buckets import Scope
from courtlake.sources.snapshot import Snapshot
from courtlake.sources.warehouse import Warehouse
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    return Snapshot(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def filled(spark, snapshot):
    warehouse = Warehouse.scratch(spark)
    warehouse.import_silver(snapshot.silver)
    return warehouse


def test_flatten_uses_one_shuffle_and_no_joins_or_python_udfs(spark, snapshot):
    plan = get_physical_plan(feed.flatten_box_score(spark, snapshot.folder))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python|Arrow", plan)


def test_each_response_body_is_parsed_once(snapshot):
    plan = get_physical_plan(
        flatten.get_failed_documents(parse_games(snapshot.responses)), "formatted"
    )
    assert plan.count("parseJson") == len(APIS)


def test_response_filters_are_pushed_down(spark, snapshot):
    plan = get_physical_plan(feed.flatten_header(spark, snapshot.folder), "formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(api,Header\).*EqualTo\(status_code,429\)", plan
    )


def test_watermark_query_prunes_body_column(spark, snapshot):
    assert "body" not in get_physical_plan(
        feed.season_watermarks(spark, snapshot.folder), "formatted"
    )


def test_season_leaders_apply_group_limit_before_shuffle(spark, snapshot):
    plan = get_physical_plan(analytics.season_leaders(spark, snapshot.folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("day", "year"), [(date(2026, 8, 31), 2025), (date(2026, 9, 1), 2026)]
)
def test_current_season_filter_is_pushed_down(snapshot, day, year):
    plan = get_physical_plan(
        filter_current_season(snapshot.responses, day), "formatted"
    )
    assert f"StringEndsWith(season_code,{year})" in plan


def test_scope_prunes_partitions(spark, filled):
    scope = Scope(spark.sql("SELECT 'E2025' AS season_code"))
    plan = get_physical_plan(
        filled.box_scores.read_matching(scope, ["season_code"]), "formatted"
    )
    assert re.search(r"PartitionFilters: .*season_bucket.*2025\d{3}", plan)


@pytest.fixture
def earlier_plans(spark, monkeypatch):
    """Capture the plans of checkpointed or staged DataFrames, which the final plan omits."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    return plans


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_single_partitions(
    filled, snapshot, earlier_plans, name
):
    final_plan = get_physical_plan(
        run_report(name, filled, responses=snapshot.responses, season_year=2025)
    )
    plans = "".join([*earlier_plans, final_plan])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plans
    )
