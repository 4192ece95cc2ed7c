"""Batch and streaming file readers with explicit schemas."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtlake.runtime import path_exists
from courtlake.schemas import RESPONSES_SCHEMA

FILE_FORMATS = ("parquet", "orc", "json")
# JSON documents compress much better with this codec than with Spark's default.
DOCUMENT_CODEC = "zstd"
# File pruning falls back to a full scan when more than this many files match.
MAX_FILES_TO_PICK = 10_000


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the files under `path`. Fail on JSON records that violate `schema` to avoid data loss."""
    return spark.read.load(path, file_format, schema, mode="FAILFAST")


def read_responses(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the API responses that the feed client landed under `path`."""
    return read_files(spark, path, RESPONSES_SCHEMA, file_format)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame | None:
    """Read the files under `path`, or return None if the path doesn't exist."""
    return (
        read_files(spark, path, schema, file_format)
        if path_exists(spark, path)
        else None
    )


def prune_files(
    df: DataFrame, filter_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Restrict `df` to files that contain at least one row selected by `filter_rows`.

    A join-based filter can't be pushed down to the scan. This first pass reads only the filter's
    columns, so wide columns are never read from non-matching files. A DataFrame that isn't read
    directly from files is returned unchanged.
    """
    try:
        file_name_col = df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return df
    matched_files_df = (
        filter_rows(df.withColumn("_file", file_name_col)).select("_file").distinct()
    )
    file_names = [name for (name,) in matched_files_df.take(MAX_FILES_TO_PICK + 1)]
    return (
        df.filter(file_name_col.isin(file_names))
        if len(file_names) <= MAX_FILES_TO_PICK
        else df
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in `folder`, reading each file exactly once."""
    reader = (
        spark.readStream.format(file_format).schema(schema).option("mode", "FAILFAST")
    )
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)
