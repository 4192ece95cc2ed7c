"""Recoverable bucket rewrites, staged in the table's folder until fully published.

Overwriting plain files isn't atomic. Staging the complete new contents of the buckets first
makes the overwrite safe to retry after any interruption.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.runtime import (
    resolve_hadoop_path,
    attach_observation,
    path_exists,
    unique_name,
)
from courtlake.sources.buckets import BUCKET_COLUMN

# Spark's readers skip folders whose names start with an underscore.
_FOLDER = "_rewrites"


@dataclass(frozen=True)
class Rewrite:
    """A staged overwrite that replaces `buckets` with `rows` and truncates the `emptied` ones."""

    folder: str
    rows: DataFrame
    emptied: frozenset[int]
    is_own: bool
    filled: frozenset[int] | None = None

    @cached_property
    def buckets(self) -> frozenset[int]:
        """The buckets replaced by this rewrite. Scans `rows` if `filled` is unknown."""
        if self.filled is not None:
            return self.emptied | self.filled
        bucket_rows = self.rows.select(BUCKET_COLUMN).distinct().collect()
        return self.emptied | {bucket for (bucket,) in bucket_rows}

    @classmethod
    def prepare(
        cls, location: str, df: DataFrame, stale_buckets: Collection[int]
    ) -> "Rewrite":
        """Stage `df` to replace both the buckets it contains and `stale_buckets`."""
        spark = df.sparkSession
        folder = f"{location}/{_FOLDER}/{unique_name('rewrite')}"
        df, observation = attach_observation(df, filled=F.collect_set(BUCKET_COLUMN))
        try:
            df.write.parquet(f"{folder}/rows")
        except Exception:
            _remove_rewrite_folder(spark, folder)
            raise
        populated_buckets = frozenset(observation.get["filled"])
        empty_buckets = frozenset(stale_buckets) - populated_buckets
        for marker in (*(f"emptied/{bucket}" for bucket in empty_buckets), "ready"):
            _touch(spark, f"{folder}/{marker}")
        staged_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
        return cls(
            folder, staged_df, empty_buckets, is_own=True, filled=populated_buckets
        )

    @classmethod
    def unfinished(cls, spark: SparkSession, location: str) -> "Rewrite | None":
        """Return the rewrite under `location` that was prepared but not closed, if any."""
        for name in _list_folder(spark, f"{location}/{_FOLDER}"):
            folder = f"{location}/{_FOLDER}/{name}"
            if path_exists(spark, f"{folder}/ready") and not path_exists(
                spark, f"{folder}/done"
            ):
                staged_df = spark.read.parquet(f"{folder}/rows")
                empty_buckets = frozenset(
                    map(int, _list_folder(spark, f"{folder}/emptied"))
                )
                return cls(folder, staged_df, empty_buckets, is_own=False)
        return None

    def close(self) -> None:
        """Mark the rewrite as complete. Only the run that staged the files deletes them."""
        spark = self.rows.sparkSession
        if self.is_own:
            _remove_rewrite_folder(spark, self.folder)
        else:
            _touch(spark, f"{self.folder}/done")


def _remove_rewrite_folder(spark: SparkSession, folder: str) -> None:
    """Delete the `ready` marker, then the folder, so a partial delete never looks like a rewrite."""
    for path in (f"{folder}/ready", folder):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def _touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def _list_folder(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
