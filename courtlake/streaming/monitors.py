"""Streaming monitors for fetch health and game readiness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions import json_values as J
from courtlake.operators.versions import find_new_rows
from courtlake.quality.feed import STATUS_COUNTS
from courtlake.runtime import checkpoint
from courtlake.schemas import (
    APIS,
    BIGINT,
    GAME_KEY,
    INT,
    RESPONSE_KEY,
    STATUS_OK,
    STRING,
    schema,
)
from courtlake.sources.buckets import Scope
from courtlake.sources.table import Table
from courtlake.sources.warehouse import Warehouse
from courtlake.streaming.runner import StreamJob

_HOUR_KEY = ("run_hour", "api")
_HOURLY_COUNTS = {**STATUS_COUNTS, "empty_bodies": "count_if(is_empty)"}
_DELIVERY_TIMES = {f"{api.lower()}_time": api for api in APIS}


def fetch_health_table(warehouse: Warehouse) -> Table:
    """Return the table of hourly counts maintained by `fetch_health`."""
    table_schema = schema(
        run_hour=STRING, api=STRING, **dict.fromkeys(_HOURLY_COUNTS, BIGINT)
    )
    return warehouse.table("fetch_health", table_schema)


def fetch_health(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Count throttled, failed and empty responses per hour and API, ignoring duplicates.

    Response keys are stored in `fetch_log`, from which each batch recomputes the affected hours.
    """
    fetches = responses.selectExpr(
        *RESPONSE_KEY,
        f"left(ingestion_time, {len('yyyyMMdd_HH')}) AS run_hour",
        "status_code",
        f"status_code = {STATUS_OK} AND zeroifnull(octet_length(body)) = 0 AS is_empty",
    )
    fetch_log = warehouse.table("fetch_log", fetches.schema)
    table = fetch_health_table(warehouse)

    def write_batch(batch: DataFrame) -> None:
        batch = checkpoint(batch.distinct())
        fetch_log.append_new_keys(batch, RESPONSE_KEY)
        hour_range = F.array(F.min("run_hour"), F.max("run_hour"))
        hours = Scope(batch.select(*_HOUR_KEY).distinct(), span=hour_range)
        if hours.is_empty:
            return
        # The log is appended in time order, so this range filter skips most of its files.
        recent_fetches = fetch_log.read().filter(
            F.col("run_hour").between(*hours.measured["span"])
        )
        counts = (
            hours.join(recent_fetches, _HOUR_KEY, "left_semi")
            .groupBy(*_HOUR_KEY)
            .agg(
                *(
                    F.expr(f"{agg_expr} AS {name}")
                    for name, agg_expr in _HOURLY_COUNTS.items()
                )
            )
        )
        table.replace(checkpoint(counts), _HOUR_KEY, hours)

    return StreamJob(fetches, write_batch)


def game_readiness_table(warehouse: Warehouse) -> Table:
    """Return the table of per-game state maintained by `game_readiness`."""
    table_schema = schema(
        season_code=STRING,
        game_code=BIGINT,
        **dict.fromkeys(_DELIVERY_TIMES, STRING),
        ready_time=STRING,
        missing_documents=INT,
    )
    return warehouse.table("game_readiness", table_schema)


def game_readiness(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Track when each of a game's documents was first delivered, and when all three had arrived.

    A delivery is an HTTP 200 response with a JSON object body. Later failures do not reset it.
    """
    J.allow_duplicate_keys(responses.sparkSession)
    table = game_readiness_table(warehouse)
    is_delivered = f"status_code = {STATUS_OK} AND {J.is_json_object('body')}"
    deliveries = responses.selectExpr(
        *GAME_KEY,
        *(
            f"if(api = '{api}' AND {is_delivered}, ingestion_time, NULL) AS {name}"
            for name, api in _DELIVERY_TIMES.items()
        ),
    )

    def write_batch(batch: DataFrame) -> None:
        games = Scope(_aggregate_readiness(batch))
        existing = table.read_matching(games, GAME_KEY)
        changed = Scope(
            find_new_rows(_aggregate_readiness(games.rows.union(existing)), existing)
        )
        table.replace(changed.rows, GAME_KEY, changed)

    return StreamJob(deliveries, write_batch)


def _aggregate_readiness(deliveries: DataFrame) -> DataFrame:
    missing_count = " + ".join(f"int({name} IS NULL)" for name in _DELIVERY_TIMES)
    return (
        deliveries.groupBy(*GAME_KEY)
        .agg(*(F.min(name).alias(name) for name in _DELIVERY_TIMES))
        .selectExpr(
            "*",
            f"if({missing_count} = 0, greatest({', '.join(_DELIVERY_TIMES)}), NULL) AS ready_time",
            f"{missing_count} AS missing_documents",
        )
    )
