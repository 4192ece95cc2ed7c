"""Compact the small files produced by incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.frames import union_all
from courtlake.sources.bucketed import BucketedTable
from courtlake.sources.table import Table

TARGET_FILE_BYTES = 128 * 2**20


def compact_tables(
    tables: Sequence[Table], file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact `tables` and return each table's file count and size in bytes before and after.

    Merges small files and splits large ones without changing any rows. Partitions that already
    meet the target size are skipped, and an interrupted run is safe to retry. For transactional
    table formats, use the format's own compaction command.
    """
    for table in tables:
        if not isinstance(table, BucketedTable):
            raise ValueError(f"compact {table.name} with the tools of its format")
    # Compact sequentially because the output file size is a session-level setting.
    return union_all(_compact_table(table, file_bytes) for table in tables)


def _compact_table(table: BucketedTable, file_bytes: int) -> DataFrame:
    def get_file_stats() -> tuple[int, int]:
        return tuple(
            table.files().selectExpr("count(*)", "zeroifnull(sum(bytes))").first()
        )

    stats_before = stats_after = (0, 0)
    if table.exists():
        stats_before = get_file_stats()
        table.compact(file_bytes)
        stats_after = get_file_stats()
    metric_columns = (
        F.lit(value).cast("bigint") for value in (*stats_before, *stats_after)
    )
    report_df = table.spark.range(1).select(F.lit(table.name), *metric_columns)
    return report_df.toDF(
        "table_name", "files_before", "bytes_before", "files_after", "bytes_after"
    )
