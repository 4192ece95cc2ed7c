"""Deduplicate responses to the latest one per game and API. These are called documents.

The client retries after throttling and re-fetches games later. Only status 429 responses are
discarded. Any other response is eligible, regardless of its body, and the latest one is kept.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions import json_values
from courtlake.operators.lookup import Lookup, estimate_total_bytes
from courtlake.schemas import (
    APIS,
    GAME_KEY,
    RESPONSES_SCHEMA,
    STATUS_OK,
    STATUS_THROTTLED,
)

# Sort order of a game's responses. Status only breaks ties between stored copies of a response.
RECENCY_ORDER = "(ingestion_time, attempt, status_code)"
_LATEST_RESPONSE_SQL = (
    f"max_by(struct(ingestion_time, attempt, status_code, body), {RECENCY_ORDER})"
)

# Target bytes sorted per task, and the minimum below which more tasks only add small files.
BYTES_PER_TASK = 64 * 2**20
_MIN_BYTES_PER_TASK = 4 * 2**20


def answered(responses: DataFrame, apis: Sequence[str] = APIS) -> DataFrame:
    """Return the non-throttled responses of the given APIs."""
    return responses.filter(
        F.col("api").isin(*apis) & (F.col("status_code") != STATUS_THROTTLED)
    )


def get_latest_documents(responses: DataFrame) -> DataFrame:
    """Return the latest non-throttled response per game and API, by run and then attempt."""
    return (
        answered(responses)
        .groupBy(*GAME_KEY, "api")
        .agg(F.expr(f"{_LATEST_RESPONSE_SQL} AS newest"))
        .select(*GAME_KEY, "api", "newest.*")
        .select(*RESPONSES_SCHEMA.names)
    )


def pivot_documents_by_game(
    responses: DataFrame, apis: Sequence[str] = APIS, keys: Sequence[str] = GAME_KEY
) -> DataFrame:
    """Pivot to one row per game (or finer `keys`) with each API's `_body`, `_status` and `_time`.

    A single shuffle both deduplicates the responses and groups each game's documents, which
    avoids joining them to their Header.
    """
    latest_aggs = [
        F.expr(f"{_LATEST_RESPONSE_SQL} FILTER (WHERE api = '{api}') AS {api}")
        for api in apis
    ]
    columns_by_suffix = {
        "body": "body",
        "status": "status_code",
        "time": "ingestion_time",
    }
    return (
        answered(responses, apis)
        .groupBy(*keys)
        .agg(*latest_aggs)
        .selectExpr(
            *keys,
            *(
                f"{api}.{column} AS {api.lower()}_{suffix}"
                for api in apis
                for suffix, column in columns_by_suffix.items()
            ),
        )
    )


def repartition_by_game(responses: DataFrame) -> DataFrame:
    """Repartition non-throttled responses by game into partitions of bounded size.

    `pivot_documents_by_game` reuses this shuffle. Otherwise it would sort every input split and
    every shuffle partition, which Spark sizes by compressed bytes, causing both sorts to spill.
    Only skewed games too large for one task are deduplicated first. No document is dropped.
    """
    unthrottled = answered(responses).select(*RESPONSES_SCHEMA.names)
    game_sizes = unthrottled.groupBy(*GAME_KEY).agg(
        estimate_total_bytes(unthrottled.schema).alias("bytes")
    )
    total_bytes, max_game_bytes = game_sizes.selectExpr(
        "zeroifnull(sum(bytes))", "zeroifnull(max(bytes))"
    ).first()
    if max_game_bytes > BYTES_PER_TASK:
        skewed_games = Lookup(game_sizes.filter(F.col("bytes") > BYTES_PER_TASK))
        non_skewed, skewed = (
            skewed_games.join(unthrottled, GAME_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        unthrottled = non_skewed.unionByName(get_latest_documents(skewed))
    cores = responses.sparkSession.sparkContext.defaultParallelism
    full_wave_tasks = ceil(total_bytes / (BYTES_PER_TASK * cores)) * cores
    num_partitions = max(
        min(full_wave_tasks, ceil(total_bytes / _MIN_BYTES_PER_TASK)), 1
    )
    return unthrottled.repartition(num_partitions, *GAME_KEY)


def filter_json_documents(responses: DataFrame) -> DataFrame:
    """Select the responses for bronze: valid JSON of any schema, kept unchanged as `raw_json`."""
    json_values.allow_duplicate_keys(responses.sparkSession)
    return responses.filter(json_values.is_json("body")).withColumnRenamed(
        "body", "raw_json"
    )


def bronze_as_responses(bronze: DataFrame) -> DataFrame:
    """Convert bronze documents to successful responses so that they can be reparsed.

    Documents stored without an attempt number sort before every attempt of the same run.
    """
    attempt = F.col("attempt") if "attempt" in bronze.columns else F.lit(0)
    response_columns = {
        "attempt": attempt,
        "status_code": F.lit(STATUS_OK),
        "body": F.col("raw_json"),
    }
    return bronze.withColumns(response_columns).select(*RESPONSES_SCHEMA.names)
