"""The warehouse database and accessors for its bronze, silver and gold tables."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlake import schemas
from courtlake.operators.frames import union_all
from courtlake.runtime import run_concurrently, new_scratch_path, unique_name
from courtlake.sources.bucketed import BUCKET_BYTES, BucketedTable
from courtlake.sources.buckets import BUCKET_COLUMN
from courtlake.sources.table import Table, to_sql_literal
from courtlake.sources.transactional import TRANSACTIONAL_FORMATS, TransactionalTable

_scratch_databases: list[str] = []


class Warehouse:
    """A catalog database, created if it does not exist.

    If `location` is set, tables written there by an earlier session are re-registered when they
    are missing from the catalog. Non-transactional tables use partitions of about
    `bucket_bytes`. A transactional `file_format` requires its connector and a persistent catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        file_format: str = "parquet",
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", database, re.ASCII):
            raise ValueError(f"{database!r} is not a database name")
        self.spark = spark
        self.database = database
        self.location = location
        self._bucket_bytes = bucket_bytes
        self._file_format = file_format
        self._tables: dict[str, Table] = {}
        location_clause = f"LOCATION {to_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession, **options: object) -> "Warehouse":
        """Create an empty warehouse on shared storage for jobs that must not modify their input."""
        database = unique_name("courtlake")
        path_literal = to_sql_literal(new_scratch_path(spark, "warehouse"))
        spark.sql(f"CREATE DATABASE {database} LOCATION {path_literal}")
        _scratch_databases.append(database)
        return cls(spark, database, **options)

    def table(
        self, name: str, schema: StructType, file_format: str | None = None
    ) -> Table:
        """Return the named table, which is created lazily when rows are first written."""
        if name not in self._tables:
            self._tables[name] = self._open(
                name, schema, file_format or self._file_format
            )
        return self._tables[name]

    def stored_table(self, name: str) -> Table:
        """A bronze, silver or gold table, or any other of this library that the catalog knows."""
        full_name = f"{self.database}.{name}"
        bronze = (
            get(api)
            for get in (self.bronze, self.bronze_history)
            for api in schemas.APIS
        )
        for table in (*bronze, *self.silver.values(), self.player_stats):
            if table.name == full_name:
                return table
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}")
        provider = metadata.filter("col_name = 'Provider'").first().data_type
        return self.table(
            name, self.spark.table(full_name).drop(BUCKET_COLUMN).schema, provider
        )

    def bronze(self, api: str) -> Table:
        """Return an API's bronze table, with one raw document per game."""
        return self.table(f"bronze_{api.lower()}", schemas.BRONZE_SCHEMA)

    def bronze_history(self, api: str) -> Table:
        """Return an API's bronze history table, with one raw document per fetch."""
        return self.table(
            f"bronze_{api.lower()}_history", schemas.BRONZE_HISTORY_SCHEMA
        )

    @property
    def response_log(self) -> Table:
        """Log of streamed responses. Unlike bronze, it keeps malformed bodies and status codes."""
        return self.table("response_log", schemas.RESPONSES_SCHEMA)

    @property
    def headers(self) -> Table:
        """Silver table with one row per game."""
        return self.table("silver_header", schemas.HEADERS_SCHEMA)

    @property
    def box_scores(self) -> Table:
        """Silver table with one row per game and player."""
        return self.table("silver_box_score", schemas.BOX_SCORES_SCHEMA)

    @property
    def comparisons(self) -> Table:
        """Silver table with one row of team totals per game."""
        return self.table("silver_comparison", schemas.COMPARISONS_SCHEMA)

    @property
    def silver(self) -> dict[str, Table]:
        """The three silver tables, keyed by the names used in reports."""
        return {
            "game_headers": self.headers,
            "box_scores": self.box_scores,
            "game_comparisons": self.comparisons,
        }

    @property
    def failures(self) -> Table:
        """Table of documents that failed to load, with the failure reason."""
        return self.table("failed_documents", schemas.FAILURES_SCHEMA)

    @property
    def player_stats(self) -> Table:
        """Gold table with one row of regular-season averages per player and season."""
        return self.table("gold_player_stats", schemas.PLAYER_STATS_SCHEMA)

    def read_bronze(self) -> DataFrame:
        """Return the union of the bronze tables for all APIs."""
        return union_all(self.bronze(api).read() for api in schemas.APIS)

    def import_bronze(self, documents: DataFrame) -> None:
        """Load each API's bronze table from a combined export of all APIs."""
        run_concurrently(
            self.spark,
            *(
                partial(
                    self.bronze(api).overwrite, documents.filter(F.col("api") == api)
                )
                for api in schemas.APIS
            ),
        )

    def import_silver(
        self, exports: dict[str, DataFrame], mode: str = "append"
    ) -> None:
        """Import exported silver tables. `append` deduplicates; `overwrite` copies them as is."""
        run_concurrently(
            self.spark,
            *(
                partial(self.silver[name].write, rows, mode)
                for name, rows in exports.items()
            ),
        )

    def _open(self, name: str, schema: StructType, file_format: str) -> Table:
        full_name = f"{self.database}.{name}"
        table_args = self.spark, full_name, schema.toNullable(), file_format
        if file_format in TRANSACTIONAL_FORMATS:
            return TransactionalTable(*table_args)
        table = self._plain_table_class(full_name)(*table_args, self._bucket_bytes)
        if self.location and not table.exists():
            table.attach(f"{self.location}/{name}")
        return table

    def _plain_table_class(self, name: str) -> type[BucketedTable]:
        return BucketedTable


def drop_scratch_warehouses(spark: SparkSession) -> None:
    """Drop this process's scratch warehouses. Call only after their results are consumed."""
    while _scratch_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_scratch_databases.pop()} CASCADE")
