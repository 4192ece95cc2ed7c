"""Deduplication, conflict detection and change detection using row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.operators.lookup import Lookup

FINGERPRINT_COLUMNS = ("_forward", "_backward")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns`, to compare rows without shuffling every column.

    Fingerprints are only compared within a key, so the collision probability is 2**-64 per pair
    of versions regardless of table size. Spark's hash skips nulls, so each column's null flag
    is also hashed to distinguish (null, 5) from (5, null).
    """
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)})"
    )


def checksum() -> Column:
    """Return an order-independent checksum that matches for equal multisets of rows.

    The aggregate contains the row count and the sum of each column in `FINGERPRINT_COLUMNS`.
    """
    sums = (F.sum(F.col(name).cast("decimal(38)")) for name in FINGERPRINT_COLUMNS)
    return F.struct(F.count("*"), *sums)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into known unique rows and possible duplicates by `keys`. Nulls compare equal.

    Only hashes are shuffled, and callers only need to group the candidates. Hash collisions just
    add candidates. If the duplicate hashes are too large to broadcast, every row is a candidate.
    `rows` is evaluated more than once and must be deterministic.
    """
    hashed_df = rows.withColumn("_hash", fingerprint(keys))
    duplicate_hashes = Lookup(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if duplicate_hashes.is_empty:
        return rows, rows.limit(0)
    if not duplicate_hashes.fits_broadcast:
        return rows.limit(0), rows
    unique_df, candidates_df = (
        duplicate_hashes.join(hashed_df, ["_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop("_hash"), candidates_df.drop("_hash")


def deduplicate(rows: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Remove duplicates like `dropDuplicates`, but shuffle only the possible duplicate rows."""
    keys = list(keys or rows.columns)
    unique_df, candidates_df = split_duplicate_candidates(rows, keys)
    return unique_df.union(candidates_df.dropDuplicates(keys))


def distinct_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on all input columns and return only `columns`."""
    hashed_df = rows.select(*columns, fingerprint(rows.columns).alias("_version"))
    return hashed_df.distinct().drop("_version")


def deduplicate_with_conflict_check(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return `columns` from one row per key, with `agreed` true if all its rows are identical.

    Uses one shuffle with partial aggregation, regardless of the number of duplicates or versions
    per key. `columns` may be aliased SQL expressions. Row selection is deterministic across task
    retries.
    """
    row_hash = fingerprint(rows.columns)
    hashed_df = rows.withColumn("_version", row_hash)
    is_consistent = F.expr("min(_version) = max(_version) AS agreed")
    if not columns:
        return hashed_df.groupBy(*keys).agg(is_consistent)
    return (
        hashed_df.selectExpr(*keys, "_version", f"struct({', '.join(columns)}) AS _row")
        .groupBy(*keys)
        .agg(is_consistent, F.expr("min_by(_row, _version) AS _row"))
        .selectExpr(*keys, "_row.*", "agreed")
    )


def get_consistent_records(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row of `key` and `columns` for each key whose rows match in every column."""
    return (
        deduplicate_with_conflict_check(rows, [key], columns)
        .filter("agreed")
        .drop("agreed")
    )


def find_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct `rows` that are not in `existing_df`, using null-safe equality.

    Unlike `subtract`, which joins first, this partially aggregates both sides before the shuffle.
    """
    combined_df = rows.selectExpr("*", "false AS _stored").unionByName(
        existing_df.selectExpr("*", "true AS _stored")
    )
    distinct_df = combined_df.groupBy(*rows.columns).agg(
        F.expr("max(_stored) AS _stored")
    )
    return distinct_df.filter("NOT _stored").drop("_stored")


def with_fingerprints(rows: DataFrame) -> DataFrame:
    """Add both `FINGERPRINT_COLUMNS` (128 bits in total). Rows count as equal if both match."""
    column_orders = rows.columns, rows.columns[::-1]
    return rows.withColumns(
        {
            name: fingerprint(columns)
            for name, columns in zip(FINGERPRINT_COLUMNS, column_orders)
        }
    )


def find_changed_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `keys` of new or changed rows by comparing both inputs' `FINGERPRINT_COLUMNS`."""
    columns = [*keys, *FINGERPRINT_COLUMNS]
    return find_new_rows(rows.select(columns), existing_df.select(columns)).select(
        *keys
    )
