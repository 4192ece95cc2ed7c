"""Every version of each box-score row, so that silver can be read as of any past run."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlake.feed import flatten
from courtlake.feed.documents import RECENCY_ORDER, answered, pivot_documents_by_game
from courtlake.feed.games import parse_documents
from courtlake.operators.lookup import estimate_total_bytes
from courtlake.operators.versions import split_duplicate_candidates
from courtlake.schemas import (
    BOX_SCORES_SCHEMA,
    BOXSCORE,
    GAME_KEY,
    HEADER,
    STRING,
    schema,
)
from courtlake.sources.table import Table
from courtlake.sources.warehouse import Warehouse

HISTORY_SCHEMA = StructType(
    [*BOX_SCORES_SCHEMA, *schema(valid_from=STRING, valid_to=STRING)]
)
# A task sorts its games' documents and their rows, which are many times their compressed size.
BYTES_PER_TASK = 64 * 2**20

_APIS = (HEADER, BOXSCORE)


def history_table(warehouse: Warehouse) -> Table:
    """The table that `publish_history` writes."""
    return warehouse.table("silver_box_score_history", HISTORY_SCHEMA)


def publish_history(warehouse: Warehouse, responses: DataFrame) -> None:
    """Rebuild the history table from all landed `responses`."""
    history_table(warehouse).rebuild(build_box_score_history(responses))


def read_as_of(warehouse: Warehouse, time: str) -> DataFrame:
    """The box-score rows that were current after the run at `time` (`yyyyMMdd_HHmmss`)."""
    has_ended = (F.col("valid_to") <= time).eqNullSafe(True)
    current = (
        history_table(warehouse)
        .read()
        .filter((F.col("valid_from") <= time) & ~has_ended)
    )
    return current.select(*BOX_SCORES_SCHEMA.names)


def build_box_score_history(responses: DataFrame) -> DataFrame:
    """Each distinct box-score row, once for every unbroken span of runs in which it was current.

    `valid_from` is the run that brought it, and `valid_to` the one that corrected or broke its
    Boxscore or Header, or null. Fetching equal values again neither starts nor ends a span.
    """
    states = parse_documents(
        _get_latest_documents_per_run(responses), _APIS, with_values=True
    )
    rows = flatten.box_score_rows(
        states, "game_code", "run", "time", "next_time", distinct=True
    )
    # All groups lie within a game, so they reuse the shuffle that ordered its runs.
    same_row = ["game_code", *BOX_SCORES_SCHEMA.names]
    span = F.col("run") - F.row_number().over(
        Window.partitionBy(*same_row).orderBy("run")
    )
    return (
        rows.withColumn("span", span)
        .groupBy(*same_row, "span")
        .agg(
            F.expr("min(time) AS valid_from"),
            F.expr("max_by(next_time, run) AS valid_to"),
        )
        .select(*HISTORY_SCHEMA.names)
    )


def _get_latest_documents_per_run(responses: DataFrame) -> DataFrame:
    """A game's newest documents as of each run that fetched one.

    Copies and retries are reduced first, so a game has no more rows than the client had runs.
    """
    fetched = pivot_documents_by_game(
        _deduplicate_and_partition_by_game(responses),
        _APIS,
        [*GAME_KEY, "ingestion_time"],
    )
    runs = Window.partitionBy(*GAME_KEY).orderBy("ingestion_time")

    def newest(api: str) -> Column:
        document = F.expr(
            f"if({api}_status IS NULL, NULL, struct({api}_status, {api}_body))"
        )
        return F.last(document, ignorenulls=True).over(runs).alias(f"newest_{api}")

    names = [api.lower() for api in _APIS]
    return fetched.select(
        *GAME_KEY,
        F.row_number().over(runs).alias("run"),
        F.col("ingestion_time").alias("time"),
        F.lead("ingestion_time").over(runs).alias("next_time"),
        *map(newest, names),
    ).select(
        *GAME_KEY, "run", "time", "next_time", *(f"newest_{name}.*" for name in names)
    )


def _deduplicate_and_partition_by_game(responses: DataFrame) -> DataFrame:
    """Each run's last answers, partitioned by game into as many tasks as their bytes call for."""
    answers = answered(responses, _APIS)
    (size,) = answers.agg(estimate_total_bytes(answers.schema)).first()
    tasks = max(
        ceil(size / BYTES_PER_TASK),
        answers.sparkSession.sparkContext.defaultParallelism,
    )
    fetch = [*GAME_KEY, "api", "ingestion_time"]
    single, retried = split_duplicate_candidates(answers, fetch)
    last = retried.groupBy(*fetch).agg(
        F.expr(f"max_by(struct(*), {RECENCY_ORDER}) AS answer")
    )
    return single.union(last.select("answer.*")).repartition(tasks, *GAME_KEY)
