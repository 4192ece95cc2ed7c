"""Skew-resistant many-to-one joins against a lookup table."""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from courtlake.runtime import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20
# Keys with more rows than this are treated as hot and salted across multiple tasks.
MAX_ROWS_PER_KEY = 1_000_000

_BYTES_PER_FIELD = 8


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for reuse across joins.

    Tables up to `MAX_BROADCAST_BYTES` are broadcast to avoid shuffling the large side. Otherwise
    both sides are shuffled and the large side's hot keys are salted. Checkpointing also preserves
    the table's contents when its source tables are overwritten.

    Additional `aggregates` are computed in the same pass and stored in `measured`.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self.rows, self.measured = checkpoint_with_metrics(
            rows,
            rows=F.expr("count(*)"),
            bytes=estimate_total_bytes(rows.schema),
            **aggregates,
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.measured["rows"] == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table's estimated size is within the broadcast threshold."""
        return self.measured["bytes"] <= MAX_BROADCAST_BYTES

    def subset(self, rows: DataFrame) -> Self:
        """Return a copy restricted to `rows`, which must already be materialised.

        Metrics are not recomputed, so they are upper bounds for the subset.
        """
        lookup = copy(self)
        lookup.rows = rows.select(self.rows.columns)
        return lookup

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to this table on `keys`. `how` is inner, left, left_semi or left_anti."""
        lookup_df = self.rows if how in ("inner", "left") else self.rows.select(*keys)
        return self._join(rows, lookup_df, keys, how)

    def mark(self, rows: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` to `rows` indicating whether their `keys` are in this table."""
        flagged_keys = self.rows.selectExpr(*keys, f"true AS {flag_col}")
        return self._join(rows, flagged_keys, keys, "left").fillna({flag_col: False})

    def _join(
        self, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        if self.fits_broadcast:
            return rows.join(F.broadcast(lookup_df), list(keys), how)
        hot_keys = find_hot_keys(rows, keys)
        if hot_keys.is_empty:
            return rows.join(lookup_df.hint("merge"), list(keys), how)
        return _salted_join(rows, lookup_df, list(keys), how, hot_keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return the keys that exceed `MAX_ROWS_PER_KEY`, with their salt bucket count in `_slices`."""
    num_buckets = F.expr(f"(count(*) - 1) DIV {MAX_ROWS_PER_KEY} + 1 AS _slices")
    return Lookup(rows.groupBy(*keys).agg(num_buckets).filter("_slices > 1"))


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, hot_keys: Lookup
) -> DataFrame:
    """Join with hot keys split into salt buckets, replicating the lookup row to each bucket."""
    bucket_counts = (
        F.broadcast(hot_keys.rows) if hot_keys.fits_broadcast else hot_keys.rows
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = df.join(bucket_counts, keys, "left").fillna({"_slices": 1})
        return with_bucket_counts.withColumn("_salt", F.expr(salt_expr)).drop("_slices")

    # Salting by input partition ID also spreads duplicate rows, reads no extra columns, and is
    # deterministic across task retries.
    salted_df = add_salt(rows, "spark_partition_id() % _slices")
    replicated_df = add_salt(lookup_df, "explode(sequence(0L, _slices - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def estimate_total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the in-memory size in bytes of rows with `schema`."""
    size_exprs = [f"{_BYTES_PER_FIELD * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"zeroifnull(octet_length(to_json(`{field.name}`)))")
    return F.expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")
