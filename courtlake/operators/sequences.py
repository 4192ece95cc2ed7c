"""Sliding aggregates and running totals over ordered groups, with skew handling.

Groups that fit in one task use a standard window. Hot-key groups are range partitioned, assigned
row numbers and split into chunks. Each chunk is processed separately, along with the preceding
rows its window needs. Keys must be non-null, and `order` must be unique within each group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.operators.lookup import Lookup
from courtlake.operators.windows import with_preceding_aggregates, total, with_rank
from courtlake.runtime import checkpoint

ROWS_PER_STRETCH = 250_000


@dataclass(frozen=True)
class ScanSpec:
    """Window aggregates to compute, partitioned by `keys` and ordered by `order`.

    `sliding` defines aggregates over the current row and the `reach` preceding rows. `totals`
    defines running sums that include the current row; they may reference the sliding results.
    """

    keys: Sequence[str]
    order: Sequence[str]
    totals: Mapping[str, Column]
    sliding: Mapping[str, Column] = field(default_factory=dict)
    reach: int = 0

    def apply(self, df: DataFrame, hot_keys: Lookup) -> DataFrame:
        """Add the aggregate columns to `df`.

        `hot_keys` identifies groups that may be too large for one task. Compute it by calling
        `find_hot_keys` on the source table of `df`, so that only key columns are read.
        """
        if hot_keys.is_empty:
            return self._in_one_task(df)
        regular_df, skewed_df = (
            hot_keys.join(df, self.keys, how) for how in ("left_anti", "left_semi")
        )
        result_df = self._in_one_task(regular_df).unionByName(
            self._in_stretches(skewed_df)
        )
        return result_df.select(*df.columns, *self.sliding, *self.totals)

    def _in_one_task(self, df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        sliding_window = group_window.rowsBetween(-self.reach, Window.currentRow)
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sliding_df = df.withColumns(
            {name: agg.over(sliding_window) for name, agg in self.sliding.items()}
        )
        return sliding_df.withColumns(
            {
                name: F.zeroifnull(F.sum(expr).over(running_window))
                for name, expr in self.totals.items()
            }
        )

    def _in_stretches(self, df: DataFrame) -> DataFrame:
        chunk_size = max(ROWS_PER_STRETCH, self.reach)
        chunk_id = F.expr(f"_position DIV {chunk_size}")
        overlap_chunk_id = F.expr(f"(_position + {self.reach}) DIV {chunk_size}")
        chunk_window = Window.partitionBy(*self.keys, "_stretch").orderBy("_position")
        sliding_window = chunk_window.rowsBetween(-self.reach, Window.currentRow)
        sliding_df = checkpoint(
            self._numbered(df)
            .withColumn("_stretch", F.explode(F.sequence(chunk_id, overlap_chunk_id)))
            .withColumns(
                {name: agg.over(sliding_window) for name, agg in self.sliding.items()}
            )
            .filter(F.col("_stretch") == chunk_id)
            .drop("_stretch")
        )
        aggregates = {name: total(expr) for name, expr in self.totals.items()}
        running_totals = {
            name: F.col(name) + F.zeroifnull(expr) for name, expr in self.totals.items()
        }
        preceding_totals_df = with_preceding_aggregates(
            sliding_df, self.keys, chunk_id, "_position", **aggregates
        )
        return preceding_totals_df.withColumns(running_totals).drop("_position")

    def _numbered(self, df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to keep them stable across both reads.
        partitioned_df = df.repartitionByRange(*self.keys, *self.order)
        partitioned_df = checkpoint(
            partitioned_df.withColumn("_range", F.spark_partition_id())
        )
        numbered_df = with_rank(
            partitioned_df,
            "_position",
            self.keys,
            F.col("_range"),
            F.struct(*self.order),
        )
        return numbered_df.drop("_range")


def with_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    hot_keys: Lookup,
) -> DataFrame:
    """Add `run`, a 1-based ID for each run of consecutive equal values within a group.

    `value_column` must be non-null. Also adds `previous`, which holds the previous run's value
    on the first row of a run and is null elsewhere.
    """
    has_changed = F.col("previous") != F.col(value_column)
    spec = ScanSpec(
        keys,
        order,
        {"run": has_changed.cast("int")},
        {"previous": F.first(value_column)},
        reach=1,
    )
    return spec.apply(df, hot_keys).withColumns(
        {"run": F.col("run") + 1, "previous": F.when(has_changed, F.col("previous"))}
    )
