"""Ingest landed responses into the bronze, silver, failure and run metadata tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.feed import flatten, seasons
from courtlake.feed.documents import answered, repartition_by_game
from courtlake.feed.games import parse_games
from courtlake.feed.seasons import DEFAULT_FAILURE_LIMIT
from courtlake.functions.dates import run_stamp_now, season_year_on
from courtlake.operators.lookup import Lookup
from courtlake.plans import bronze, seasons_to_load
from courtlake.plans.bronze import BronzeScope
from courtlake.runtime import checkpoint, run_concurrently, staged
from courtlake.schemas import GAME_KEY
from courtlake.sources.buckets import Scope
from courtlake.sources.files import DOCUMENT_CODEC, prune_files
from courtlake.sources.table import Table
from courtlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IngestOptions:
    """Write options for an ingest run.

    `run_stamp` identifies the run in its metadata. `bronze_scope` selects which existing raw
    documents to replace. `whole_box_scores_only` skips all rows of a partially parsed Boxscore.
    """

    run_stamp: str = field(default_factory=run_stamp_now)
    bronze_scope: BronzeScope = BronzeScope.NOTHING
    whole_box_scores_only: bool = False


@dataclass(frozen=True)
class IngestRun:
    """Table writes for one load. `games` holds the games to write; `outcomes` covers all read.

    A resumed run starts after each season's last stored header, so the header table is written
    last and acts as the commit. If a run is interrupted before then, the next run selects the
    same games, and repeating the completed writes is idempotent.
    """

    warehouse: Warehouse
    games: DataFrame
    outcomes: DataFrame
    options: IngestOptions

    def write_all(self) -> DataFrame:
        """Write all tables, with headers last, and return the run records."""
        *_, records_df = run_concurrently(
            self.warehouse.spark,
            self.write_box_scores,
            self.write_comparisons,
            self.write_bronze,
            self.write_failures,
            self.write_records,
        )
        self.write_headers()
        return records_df

    def write_bronze(self) -> None:
        """Write each JSON document to the bronze table for its API."""
        get_bronze_rows = partial(flatten.bronze_rows, self.games)
        bronze.write_bronze(self.warehouse, get_bronze_rows, self.options.bronze_scope)

    def write_failures(self) -> None:
        """Record failed documents and delete the failure records of those that now load."""
        table = self.warehouse.failures
        scope = Scope(self.games.select(*GAME_KEY)) if table.exists() else None
        table.replace(flatten.get_failed_documents(self.games), GAME_KEY, scope)

    def write_records(self) -> DataFrame:
        """Write one run record per season and return the counters."""
        records_df = checkpoint(
            seasons.build_run_records(self.outcomes, self.options.run_stamp)
        )
        write_run_records(self.warehouse, records_df)
        return records_df.drop("unknown_phases")

    def write_box_scores(self) -> None:
        """Append player rows that are not already in silver."""
        box_scores_df = flatten.box_score_rows(
            self.games,
            distinct=True,
            whole_documents_only=self.options.whole_box_scores_only,
        )
        self.warehouse.box_scores.append_distinct(box_scores_df, free_of_repeats=True)

    def write_comparisons(self) -> None:
        """Append team totals that are not already in silver."""
        comparisons_df = flatten.comparison_rows(self.games)
        self.warehouse.comparisons.append_distinct(comparisons_df, free_of_repeats=True)

    def write_headers(self) -> None:
        """Append game headers that are not already in silver, advancing each season's watermark."""
        headers_df = flatten.header_rows(self.games)
        self.warehouse.headers.append_distinct(headers_df, free_of_repeats=True)


@contextmanager
def prepare(
    warehouse: Warehouse,
    responses: DataFrame,
    plan: DataFrame,
    options: IngestOptions | None = None,
) -> Iterator[IngestRun]:
    """Parse the planned seasons' documents once, find their stop points and yield an `IngestRun`.

    A resumed run reads response bodies only from files that contain games in its range.
    """
    plan_lookup = Lookup(
        plan.select(*seasons_to_load.PLAN_COLUMNS),
        resumes=F.max("start_code") > seasons.FIRST_GAME_CODE,
    )

    def filter_planned_games(df: DataFrame) -> DataFrame:
        return plan_lookup.join(answered(df), ["season_code"]).filter(
            "game_code >= start_code"
        )

    if plan_lookup.measured["resumes"]:
        responses = prune_files(responses, filter_planned_games)
    with staged(
        parse_games(repartition_by_game(filter_planned_games(responses))),
        DOCUMENT_CODEC,
    ) as games_df:
        outcomes_df = plan_lookup.join(
            seasons.get_game_outcomes(games_df), ["season_code"]
        )
        stop_points = seasons.find_stop_points(outcomes_df)
        yield IngestRun(
            warehouse,
            seasons.mark_loaded(games_df, stop_points).filter("loaded"),
            seasons.mark_loaded(outcomes_df, stop_points),
            options or IngestOptions(),
        )


def write_run_records(warehouse: Warehouse, records_df: DataFrame) -> Table:
    """Append the per-season run records as JSON to the `run_metadata` table and return it."""
    table = warehouse.table("run_metadata", records_df.schema, file_format="json")
    table.append(records_df)
    return table


def load(
    warehouse: Warehouse,
    responses: DataFrame,
    plan: DataFrame,
    options: IngestOptions | None = None,
) -> DataFrame:
    """Load the seasons in `plan` and return their run records."""
    with prepare(warehouse, responses, plan, options) as run:
        return run.write_all()


def load_all_seasons(
    warehouse: Warehouse,
    responses: DataFrame,
    start_code: int | None = None,
    failure_limit: int = DEFAULT_FAILURE_LIMIT,
    options: IngestOptions | None = None,
) -> DataFrame:
    """Load every landed season, as either an initial load or a catch-up load."""
    headers_df = warehouse.headers.read()
    plan = seasons_to_load.plan_landed_seasons(
        responses, headers_df, start_code, failure_limit
    )
    return load(warehouse, responses, plan, options)


def load_current_season(
    warehouse: Warehouse,
    responses: DataFrame,
    run_date: date | None = None,
    start_code: int | None = None,
    failure_limit: int = DEFAULT_FAILURE_LIMIT,
    options: IngestOptions | None = None,
) -> DataFrame:
    """Run the scheduled incremental load for seasons active on `run_date` (default: today)."""
    run_date = run_date or date.today()
    current_season_df = seasons_to_load.filter_current_season(responses, run_date)
    headers_df = warehouse.headers.read(season_year_on(run_date))
    plan = seasons_to_load.plan_landed_seasons(
        current_season_df, headers_df, start_code, failure_limit
    )
    return load(warehouse, current_season_df, plan, options)


def load_seasons(
    warehouse: Warehouse,
    responses: DataFrame,
    season_codes: list[str],
    start_code: int | None = None,
    failure_limit: int = DEFAULT_FAILURE_LIMIT,
    options: IngestOptions | None = None,
) -> DataFrame:
    """Load the listed seasons. Set `start_code` to backfill gaps and pick up corrections."""
    headers_df = warehouse.headers.read()
    plan = seasons_to_load.plan_listed_seasons(
        season_codes, headers_df, start_code, failure_limit
    )
    return load(warehouse, responses, plan, options)
