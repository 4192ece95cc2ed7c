"""Tables of plain Parquet, ORC or JSON files, partitioned into season buckets of bounded size."""

import logging
from collections.abc import Collection, Sequence
from functools import cached_property
from math import ceil
from statistics import mean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlake.operators.frames import has_rows
from courtlake.operators.lookup import estimate_total_bytes
from courtlake.operators.versions import checksum, with_fingerprints
from courtlake.runtime import folder_size, session_settings
from courtlake.sources import buckets as B
from courtlake.sources.buckets import BUCKET_COLUMN, Scope
from courtlake.sources.files import (
    DOCUMENT_CODEC,
    FILE_FORMATS,
    prune_files,
    read_if_present,
)
from courtlake.sources.rewrites import Rewrite
from courtlake.sources.table import Table

log = logging.getLogger(__name__)

BUCKET_BYTES = 256 * 2**20
# Buckets and files may deviate from their target size by this factor before they are rewritten.
SIZE_TOLERANCE = 2

_DEFAULT_COMPRESSION_RATIO = 8
_BUCKETS_TO_SAMPLE = 8
# Without concurrent file writers, each task would first sort all its rows by bucket.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Each open writer buffers one row group, which is also the smallest unit a read can be split into.
_ROW_GROUP_BYTES = 16 * 2**20


class BucketedTable(Table):
    """A partitioned table whose writes read and rewrite only the affected buckets.

    A year's buckets are split when they outgrow `bucket_bytes`, so the cost of an update is
    independent of table size. An interrupted rewrite is completed by the next write; until then,
    reads use its staged rows as if it had completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        file_format: str = "parquet",
        bucket_bytes: int = BUCKET_BYTES,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        super().__init__(spark, name, schema, file_format)
        self._layout = B.get_bucket_layout(schema.names)
        self._bucket_bytes = bucket_bytes

    def exists(self) -> bool:
        """Check whether the table is in the catalog. Raises if another system created it."""
        return super().exists() and bool(self._location)

    def attach(self, folder: str) -> None:
        """Register any files that a previous session wrote to `folder`."""
        df = read_if_present(self.spark, folder, self.schema, self._format)
        if df is None:
            return
        if BUCKET_COLUMN in df.columns:
            if pending_rewrite := Rewrite.unfinished(self.spark, folder):
                df = df.filter(~B.in_buckets(pending_rewrite.buckets))
            shard_counts = B.count_shards_by_year(self._buckets_of(df))
            df = df.filter(
                F.col(BUCKET_COLUMN) != B.season_bucket(self._layout, shard_counts)
            )
        if has_rows(df):
            raise ValueError(
                f"{folder} wasn't written by this library; import its rows instead"
            )
        self._register(known_distinct=False, folder=folder)
        self.spark.catalog.recoverPartitions(self.name)

    def read(self, season_year: int | None = None) -> DataFrame:
        if not self.exists():
            return self._no_rows()
        partition_filter = (
            F.lit(True) if season_year is None else B.in_years([season_year])
        )
        return self._scan(partition_filter).drop(BUCKET_COLUMN)

    def files(self) -> DataFrame:
        """Return the `season_bucket` and `bytes` of each data file, using a distributed listing."""
        files_df = self.spark.read.format("binaryFile").load(self._location)
        bucket = F.regexp_extract("path", f"{BUCKET_COLUMN}=([0-9]+)/[^/]*$", 1).cast(
            "bigint"
        )
        return files_df.select(
            bucket.alias(BUCKET_COLUMN), F.col("length").alias("bytes")
        )

    def compact(self, file_bytes: int) -> None:
        """Split oversized buckets and rewrite those whose file sizes are far from `file_bytes`."""
        self._divide_large_buckets()
        size_check_df = (
            self.files()
            .groupBy(BUCKET_COLUMN)
            .agg(
                F.expr(
                    f"""max(bytes) > {SIZE_TOLERANCE * file_bytes}
                OR count(*) > ceil({SIZE_TOLERANCE} * sum(bytes) / {file_bytes}) AS is_uneven"""
                )
            )
        )
        if buckets := self._buckets_of(size_check_df.filter("is_uneven")):
            rewrite = Rewrite.prepare(
                self._location, self._scan(B.in_buckets(buckets)), buckets
            )
            _, staged_bytes = folder_size(self.spark, rewrite.folder)
            rows_per_file = ceil(rewrite.rows.count() * file_bytes / staged_bytes)
            write_conf = {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
            partition_id = (
                F.array_position(F.lit(sorted(buckets)), F.col(BUCKET_COLUMN)).cast(
                    "int"
                )
                - 1
            )
            with session_settings(self.spark, write_conf):
                self._publish(
                    rewrite, rewrite.rows.repartitionById(len(buckets), partition_id)
                )

    def _definition(self) -> str:
        options = f"partitionOverwriteMode 'dynamic', 'parquet.block.size' '{_ROW_GROUP_BYTES}'"
        if self._format == "parquet" and "raw_json" in self.schema.names:
            options += f", compression '{DOCUMENT_CODEC}'"
        return f"""({self.schema.toDDL()}, {BUCKET_COLUMN} BIGINT) USING {self._format}
            OPTIONS ({options})
            PARTITIONED BY ({BUCKET_COLUMN})"""

    def _candidates(self, scope: Scope, keys: Sequence[str]) -> DataFrame:
        pending_rewrite = Rewrite.unfinished(self.spark, self._location)
        buckets = self._listed_buckets() | (
            pending_rewrite.buckets if pending_rewrite else set()
        )
        return self._scan(
            scope.partitions(keys, self._layout, B.count_shards_by_year(buckets))
        )

    def _files_with(self, scope: Scope, keys: Sequence[str]) -> DataFrame:
        candidates_df = self._candidates(scope, keys)
        return prune_files(candidates_df, lambda df: scope.join(df, keys, "left_semi"))

    def _insert(self, df: DataFrame) -> None:
        self._extend(
            df,
            B.count_shards_by_year(self._settled_buckets()) or self._first_shards(df),
        )

    def _insert_first(self, df: DataFrame, sizing_df: DataFrame) -> None:
        self._extend(
            df,
            B.count_shards_by_year(self._settled_buckets())
            or self._first_shards(sizing_df),
        )

    def _extend(self, df: DataFrame, shard_counts: dict[int, int]) -> None:
        self._write(
            _repartition_by_bucket(self._placed(df, shard_counts), shard_counts)
        )
        self._divide_large_buckets()

    def _has_been_written(self) -> bool:
        return bool(self._listed_buckets())

    def _replace_all(self, df: DataFrame) -> None:
        if stale_buckets := self._settled_buckets():
            shard_counts = B.count_shards_by_year(stale_buckets)
            self._rewrite(
                _repartition_by_bucket(self._placed(df, shard_counts), shard_counts),
                stale_buckets,
            )
            self._divide_large_buckets()
        else:
            self._insert(df)

    def _replace_keys(
        self, df: DataFrame, keys: Sequence[str], scope: Scope, skip_unchanged: bool
    ) -> None:
        """Replace the rows in `scope`. Rewrite buckets with removed rows and append to the rest."""
        if not (existing_buckets := self._settled_buckets()):
            return self._insert(df)
        shard_counts = B.count_shards_by_year(existing_buckets)
        bucketed_df = self._placed(df, shard_counts)
        candidates_df = with_fingerprints(self._candidates(scope, keys))
        if skip_unchanged and not scope.fits_broadcast:
            # Spark would push a semi join below the fingerprint projection and shuffle full rows.
            matched_df = (
                scope.mark(candidates_df, keys, "_found")
                .filter("_found")
                .drop("_found")
            )
        else:
            matched_df = scope.join(candidates_df, keys, "left_semi")
        changes_df = matched_df.selectExpr("*", "true AS _loses").unionByName(
            with_fingerprints(bucketed_df).selectExpr("*", "false AS _loses")
        )
        if skip_unchanged:
            checksum_rows = (
                changes_df.groupBy(BUCKET_COLUMN, "_loses").agg(checksum()).collect()
            )
            checksums = {
                (bucket, is_delete): digest
                for bucket, is_delete, digest in checksum_rows
            }
            bucket_changes = [
                (bucket, is_delete)
                for bucket, is_delete, digest in checksum_rows
                if digest != checksums.get((bucket, not is_delete))
            ]
        else:
            bucket_changes = (
                changes_df.select(BUCKET_COLUMN, "_loses").distinct().collect()
            )
        rewrite_buckets = {bucket for bucket, is_delete in bucket_changes if is_delete}
        if rewrite_buckets:
            retained_df = scope.outside(self._scan(B.in_buckets(rewrite_buckets)), keys)
            inserts_df = _repartition_by_bucket(
                bucketed_df.filter(B.in_buckets(rewrite_buckets)), shard_counts
            )
            self._rewrite(inserts_df.unionByName(retained_df), rewrite_buckets)
        if append_buckets := {bucket for bucket, _ in bucket_changes} - rewrite_buckets:
            self._write(
                _repartition_by_bucket(
                    bucketed_df.filter(B.in_buckets(append_buckets)), shard_counts
                )
            )
        self._divide_large_buckets()

    @cached_property
    def _location(self) -> str:
        describe_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        if details.get(BUCKET_COLUMN) != "bigint":
            raise ValueError(
                f"{self.name} wasn't created by this library; import its rows instead"
            )
        return details["Location"]

    def _listed_buckets(self) -> set[int]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            int(row.partition.removeprefix(f"{BUCKET_COLUMN}=")) for row in partitions
        }

    def _settled_buckets(self) -> set[int]:
        """Complete any interrupted rewrite, then list the buckets. Every write calls this first."""
        if pending_rewrite := Rewrite.unfinished(self.spark, self._location):
            self._publish(pending_rewrite)
            log.warning(
                "%s: finished a stopped rewrite; %s can go",
                self.name,
                pending_rewrite.folder,
            )
        return self._listed_buckets()

    def _scan(self, partition_filter: Column) -> DataFrame:
        df = self.spark.table(self.name)
        if pending_rewrite := Rewrite.unfinished(self.spark, self._location):
            df = df.filter(~B.in_buckets(pending_rewrite.buckets)).union(
                pending_rewrite.rows
            )
        return df.filter(partition_filter)

    def _placed(self, df: DataFrame, shard_counts: dict[int, int]) -> DataFrame:
        return self._own_columns(df).withColumn(
            BUCKET_COLUMN, B.season_bucket(self._layout, shard_counts)
        )

    @staticmethod
    def _buckets_of(df: DataFrame) -> set[int]:
        return {bucket for (bucket,) in df.select(BUCKET_COLUMN).distinct().collect()}

    def _first_shards(self, df: DataFrame) -> dict[int, int]:
        """Estimate shards per year so a large initial load isn't split right after it's written."""
        year_sizes = (
            df.groupBy(B.bucket_year(self._layout))
            .agg(estimate_total_bytes(self.schema))
            .collect()
        )
        uncompressed_bucket_bytes = _DEFAULT_COMPRESSION_RATIO * self._bucket_bytes
        return {
            year: B.required_shards(ceil(size / uncompressed_bucket_bytes))
            for year, size in year_sizes
        }

    def _divide_large_buckets(self) -> None:
        """Reshard years with oversized buckets. Shards are similar in size, so a sample suffices."""
        existing_buckets = sorted(self._settled_buckets())
        new_shard_counts = {}
        for year, shard_count in B.count_shards_by_year(existing_buckets).items():
            year_buckets = [
                bucket
                for bucket in existing_buckets
                if bucket // B.BUCKETS_PER_YEAR == year
            ]
            folders = (
                f"{self._location}/{BUCKET_COLUMN}={bucket}"
                for bucket in year_buckets[:_BUCKETS_TO_SAMPLE]
            )
            size_ratio = (
                mean(folder_size(self.spark, path)[1] for path in folders)
                / self._bucket_bytes
            )
            if size_ratio > SIZE_TOLERANCE:
                new_shard_counts[year] = B.required_shards(
                    ceil(shard_count * size_ratio)
                )
        if new_shard_counts:
            bucket_changed = F.col(BUCKET_COLUMN) != B.season_bucket(
                self._layout, new_shard_counts
            )
            if buckets_to_split := self._buckets_of(
                self._scan(B.in_years(new_shard_counts)).filter(bucket_changed)
            ):
                bucketed_df = self._placed(
                    self._scan(B.in_buckets(buckets_to_split)), new_shard_counts
                )
                self._rewrite(
                    _repartition_by_bucket(bucketed_df, new_shard_counts),
                    buckets_to_split,
                )

    def _rewrite(self, bucketed_df: DataFrame, stale_buckets: Collection[int]) -> None:
        """Stage and publish rows, which must be clustered by bucket, as in a direct table scan."""
        self._publish(Rewrite.prepare(self._location, bucketed_df, stale_buckets))

    def _publish(
        self, rewrite: Rewrite, repartitioned_df: DataFrame | None = None
    ) -> None:
        """Write a rewrite's staged rows to the table, using `repartitioned_df` if provided."""
        self._write(
            rewrite.rows if repartitioned_df is None else repartitioned_df,
            overwrite=True,
        )
        self._clear(rewrite.emptied)
        rewrite.close()

    def _write(self, bucketed_df: DataFrame, overwrite: bool = False) -> None:
        """Append rows with assigned buckets, or dynamically overwrite only their partitions."""
        with session_settings(bucketed_df.sparkSession, _CONCURRENT_WRITER_CONF):
            bucketed_df.write.insertInto(self.name, overwrite=overwrite)
        # Streaming writes use a cloned session, so this session must refresh its file listing.
        self.spark.catalog.refreshTable(self.name)
        log.info(
            "%s: %s", self.name, "rewrote buckets" if overwrite else "appended rows"
        )

    def _clear(self, buckets: Collection[int]) -> None:
        for bucket in buckets:
            target = f"{self.name} PARTITION ({BUCKET_COLUMN} = {bucket})"
            self.spark.sql(f"INSERT OVERWRITE {target} {self._empty_select()}")


def _repartition_by_bucket(
    bucketed_df: DataFrame, shard_counts: dict[int, int]
) -> DataFrame:
    """Rebalance sharded data by bucket so tasks don't each write a small file to every shard."""
    return (
        bucketed_df.hint("rebalance", BUCKET_COLUMN)
        if max(shard_counts.values(), default=1) > 1
        else bucketed_df
    )
