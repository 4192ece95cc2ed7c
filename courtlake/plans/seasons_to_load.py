"""Build load plans: one row per season, with its `start_code` and `failure_limit`.

A plan is a DataFrame, so a single run can load any number of seasons in parallel.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.feed.seasons import DEFAULT_FAILURE_LIMIT
from courtlake.feed.watermarks import (
    NEXT_GAME_CODE,
    get_season_watermarks,
    resolve_requests,
)
from courtlake.functions.dates import season_year_on
from courtlake.schemas import REQUESTS_SCHEMA

PLAN_COLUMNS = ("season_code", "start_code", "failure_limit")


def filter_current_season(df: DataFrame, run_date: date) -> DataFrame:
    """Filter `df` to the seasons active on `run_date`, across all competitions."""
    return df.filter(F.col("season_code").endswith(str(season_year_on(run_date))))


def plan_landed_seasons(
    responses: DataFrame,
    headers_df: DataFrame,
    start_code: int | None = None,
    failure_limit: int = DEFAULT_FAILURE_LIMIT,
) -> DataFrame:
    """Plan a load of each season in `responses`, from `start_code` or else after its watermark."""
    seasons_df = responses.select("season_code").distinct()
    if start_code is None:
        seasons_df = seasons_df.join(
            get_season_watermarks(headers_df), "season_code", "left"
        )
    start_code_expr = (
        F.expr(NEXT_GAME_CODE)
        if start_code is None
        else F.lit(start_code).cast("bigint")
    )
    return seasons_df.select("season_code", start_code_expr, F.lit(failure_limit)).toDF(
        *PLAN_COLUMNS
    )


def plan_listed_seasons(
    season_codes: Sequence[str],
    headers_df: DataFrame,
    start_code: int | None = None,
    failure_limit: int = DEFAULT_FAILURE_LIMIT,
) -> DataFrame:
    """Plan the given seasons. The first starts at `start_code` or resumes; the rest start at 1."""
    request = (0, "", datetime.now(), list(season_codes), start_code, failure_limit)
    requests_df = headers_df.sparkSession.createDataFrame([request], REQUESTS_SCHEMA)
    return resolve_requests(requests_df, headers_df).select(*PLAN_COLUMNS)


def plan_requested_reloads(requests_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Plan reloads for requests with a start code, using the latest `request_id` per season."""
    return (
        resolve_requests(requests_df.filter("game_code_start IS NOT NULL"), headers_df)
        .groupBy("season_code")
        .agg(
            F.expr("max(request_id) AS request_id"),
            F.expr("max_by(start_code, request_id) AS start_code"),
            F.expr("max_by(failure_limit, request_id) AS failure_limit"),
        )
    )
