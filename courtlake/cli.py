"""Command-line interface with one subcommand per job, each run against a single warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlake import schemas
from courtlake.feed.seasons import DEFAULT_FAILURE_LIMIT
from courtlake.plans import bronze, compaction, gold, history, ingest, migration, silver
from courtlake.plans.bronze import BronzeScope
from courtlake.plans.compaction import TARGET_FILE_BYTES
from courtlake.quality.box_scores import quarantine_invalid_rows
from courtlake.reports import REPORTS, run_report
from courtlake.runtime import session_builder
from courtlake.sources.bucketed import BUCKET_BYTES
from courtlake.sources.files import (
    FILE_FORMATS,
    read_files,
    read_responses,
    stream_files,
)
from courtlake.sources.transactional import TRANSACTIONAL_FORMATS
from courtlake.sources.warehouse import Warehouse
from courtlake.streaming import layers, monitors, refresh

# Maps each streaming job name to its factory function and input schema.
STREAMS = {
    "warehouse": (refresh.warehouse_refresh, schemas.RESPONSES_SCHEMA),
    "bronze": (layers.bronze_capture, schemas.RESPONSES_SCHEMA),
    "silver": (layers.silver_load, schemas.RESPONSES_SCHEMA),
    "box-scores": (layers.box_score_append, schemas.BOX_SCORES_SCHEMA),
    "gold": (layers.gold_refresh, schemas.BOX_SCORES_SCHEMA),
    "fetch-health": (monitors.fetch_health, schemas.RESPONSES_SCHEMA),
    "game-readiness": (monitors.game_readiness, schemas.RESPONSES_SCHEMA),
}
TABLE_FORMATS = (*FILE_FORMATS, *TRANSACTIONAL_FORMATS)

Command = Callable[[Warehouse, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, creating a session if none exists."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("courtlake").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession() or session_builder("courtlake").getOrCreate()
    )
    storage_options = {
        "bucket_bytes": args.partition_size,
        "file_format": args.table_format,
    }
    args.run(Warehouse(spark, args.database, args.location, **storage_options), args)


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load landed responses into bronze and silver; by default, resume the current seasons."""
    responses = read_responses(warehouse.spark, args.responses, args.format)
    settings = {
        "start_code": args.start_code,
        "failure_limit": args.failure_limit,
        "options": ingest.IngestOptions(
            bronze_scope=args.bronze_scope,
            whole_box_scores_only=args.whole_box_scores_only,
        ),
    }
    if args.seasons:
        run_records = ingest.load_seasons(
            warehouse, responses, args.seasons, **settings
        )
    elif args.all_seasons:
        run_records = ingest.load_all_seasons(warehouse, responses, **settings)
    else:
        run_records = ingest.load_current_season(
            warehouse, responses, args.run_date, **settings
        )
    counter_columns = [
        "game_code_start",
        "game_code_counter",
        "total_games",
        "failed_extractions",
    ]
    run_records.select("season_code", *counter_columns, "stop_reason").show()
    if args.gold:
        gold.refresh_player_stats(warehouse)


def _refresh_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Merge every player's regular-season averages from silver into gold."""
    gold.refresh_player_stats(warehouse, args.season_year)


def _rebuild_facts(warehouse: Warehouse, _args: Namespace) -> None:
    """Rebuild the gold fact table with one row per game and team."""
    gold.publish_team_game_facts(
        warehouse,
        warehouse.headers.read(),
        warehouse.box_scores.read(),
        warehouse.comparisons.read(),
    )


def _recover(warehouse: Warehouse, _args: Namespace) -> None:
    """Replay bronze into silver, without any landed responses."""
    bronze.recover_silver(warehouse)


def _dedupe(warehouse: Warehouse, _args: Namespace) -> None:
    """Remove duplicate rows from the silver tables."""
    silver.remove_repeats(warehouse).filter("rows_removed > 0").show()


def _quarantine(warehouse: Warehouse, _args: Namespace) -> None:
    """Copy box-score rows that fail arithmetic validation to a quarantine table."""
    quarantine_invalid_rows(warehouse, warehouse.box_scores.read())


def _append(warehouse: Warehouse, args: Namespace) -> None:
    """Append flattened box-score rows to silver and refresh the affected players in gold."""
    batch = read_files(
        warehouse.spark, args.batch, schemas.BOX_SCORES_SCHEMA, args.format
    )
    gold.apply_batch(warehouse, batch)


def _upsert(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert box-score rows into silver by key and refresh the affected players in gold."""
    batch = read_files(
        warehouse.spark, args.batch, schemas.BOX_SCORES_SCHEMA, args.format
    )
    gold.apply_corrections(warehouse, batch)


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files and split large files and partitions; defaults to the silver tables."""
    tables = [*map(warehouse.stored_table, args.tables)] or [*warehouse.silver.values()]
    compaction.compact_tables(tables, args.file_size).show(truncate=False)


def _history(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the box-score version history table from landed responses."""
    history.publish_history(
        warehouse, read_responses(warehouse.spark, args.responses, args.format)
    )


def _as_of(warehouse: Warehouse, args: Namespace) -> None:
    """Write or preview the box-score rows as of a given timestamp."""
    _write_or_show(history.read_as_of(warehouse, args.time), args.output)


def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Import the bronze, silver and gold tables from a database written by another system."""
    migration.import_database(warehouse, args.source)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process new files in a directory, once or continuously."""
    job_factory, schema = STREAMS[args.job]
    input_stream = stream_files(
        warehouse.spark, args.folder, schema, args.format, args.files_per_batch
    )
    job_factory(warehouse, input_stream).start(
        args.progress, args.interval
    ).awaitTermination()


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Write an audit, report or model's result to a new directory, or show its first rows."""
    responses = args.responses and read_responses(
        warehouse.spark, args.responses, args.format
    )
    result = run_report(
        args.name, warehouse, responses=responses, season_year=args.season_year
    )
    _write_or_show(result, args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _megabytes_to_bytes(text: str) -> int:
    return max(round(float(text) * 2**20), 1)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="courtlake", description="A lakehouse for basketball game feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, reads_files: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--database", required=True, help="created if it is missing"
        )
        subparser.add_argument(
            "--location", help="the folder that holds the database's tables"
        )
        subparser.add_argument(
            "--table-format", choices=TABLE_FORMATS, default="parquet"
        )
        subparser.add_argument(
            "--partition-size",
            type=_megabytes_to_bytes,
            default=BUCKET_BYTES,
            metavar="MB",
        )
        if reads_files:
            subparser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        return subparser

    _add_ingest_arguments(add_command("ingest", _ingest, reads_files=True))
    add_command("gold", _refresh_gold).add_argument(
        "--season-year", type=int, help="default: all years"
    )
    add_command("facts", _rebuild_facts)
    add_command("recover", _recover)
    add_command("dedupe", _dedupe)
    add_command("quarantine", _quarantine)
    add_command("append", _append, reads_files=True).add_argument("batch")
    add_command("upsert", _upsert, reads_files=True).add_argument("batch")
    add_command("import", _import).add_argument("source", help="the database to read")
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("tables", nargs="*")
    compact_parser.add_argument(
        "--file-size", type=_megabytes_to_bytes, default=TARGET_FILE_BYTES, metavar="MB"
    )
    add_command("history", _history, reads_files=True).add_argument("responses")
    as_of_parser = add_command("as-of", _as_of)
    as_of_parser.add_argument("time", help="yyyyMMdd_HHmmss")
    as_of_parser.add_argument("--output")
    _add_stream_arguments(add_command("stream", _stream, reads_files=True))
    _add_report_arguments(add_command("report", _report, reads_files=True))
    return parser


def _add_ingest_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("responses", help="where the feed client lands its answers")
    season_group = parser.add_mutually_exclusive_group()
    season_group.add_argument(
        "--run-date", type=date.fromisoformat, help="picks the current seasons"
    )
    season_group.add_argument(
        "--seasons", nargs="+", help="only the first may start in its middle"
    )
    season_group.add_argument("--all-seasons", action="store_true")
    parser.add_argument(
        "--start-code", type=int, help="default: after the last stored game"
    )
    parser.add_argument("--failure-limit", type=int, default=DEFAULT_FAILURE_LIMIT)
    parser.add_argument(
        "--bronze-scope",
        type=BronzeScope,
        choices=list(BronzeScope),
        default=BronzeScope.NOTHING,
        help="which stored raw documents give way to the run's",
    )
    parser.add_argument("--whole-box-scores-only", action="store_true")
    parser.add_argument("--gold", action="store_true", help="refresh gold afterwards")


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument("folder")
    parser.add_argument(
        "--progress", required=True, help="the stream's checkpoint folder"
    )
    parser.add_argument("--interval", help="keep polling, such as every '5 minutes'")
    parser.add_argument("--files-per-batch", type=int)


def _add_report_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    parser.add_argument("--responses", help="landed responses, for audits of the feed")
    parser.add_argument("--season-year", type=int, help="the seasons to forecast")
    parser.add_argument("--output")
