"""Helpers to read corpus tables, deduplicate documents by id and stage intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm.batches import text_bytes
from courtlake.operators.lookup import Lookup
from courtlake.runtime import session_settings, temporary_folder, unique_name

Stage = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, which holds one `<name>.parquet` per table."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` (as a string) modulo `n_folds` equals `fold`."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last. Null ids are dropped.

    Only the id column is scanned to find duplicates, and only duplicated rows are aggregated.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = Lookup(docs.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.is_empty:
        return docs
    deduplicated_df = (
        duplicate_ids.join(docs, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), text_bytes()).alias("row"))
    )
    return duplicate_ids.join(docs, ["doc_id"], "left_anti").union(
        deduplicated_df.select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that batch functions expect."""
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes())


@contextmanager
def workspace(
    spark: SparkSession, compression: str = "zstd", **parquet_options: object
) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame on shared storage and reads it back.

    Staged tables survive executor loss, so their upstream shuffle files are cleaned up right away.
    The tables are deleted when the context exits, so checkpoint any result needed after that.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with temporary_folder(spark, "work") as temp_dir, session_settings(
        spark, shuffle_cleanup_conf
    ):

        def stage(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{unique_name('table')}"
            df.write.options(**parquet_options).parquet(path, compression=compression)
            return spark.read.schema(df.schema).parquet(path)

        yield stage
