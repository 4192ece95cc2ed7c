"""Window computations over groups too large for one task.

A standard window sends an entire group to one task. These operators split each group into blocks,
aggregate each block to one row, apply the window to those rows, and join the results back by
block. Each task therefore processes either one block or one row per block. Keys must be non-null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


class AssociativeAggregate(NamedTuple):
    """An aggregate that can be computed by combining partial results."""

    column: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(column: Column | str) -> AssociativeAggregate:
    """Return a sum aggregate for `column`. Running sums start at 0."""
    return AssociativeAggregate(
        column, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_aggregate(column: Column | str) -> AssociativeAggregate:
    """Return a max aggregate for `column`. The result is null if there are no values."""
    return AssociativeAggregate(column, F.max, F.greatest)


def _preceding_rows_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_block_prefix_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    aggregates: dict[str, AssociativeAggregate],
) -> DataFrame:
    """Add `_block` and the aggregates over all preceding blocks in each row's group."""
    with_block_df = rows.withColumn("_block", block)
    block_aggregates_df = with_block_df.groupBy(*keys, "_block").agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
    )
    prefix_df = block_aggregates_df.withColumns(
        {
            name: agg.aggregate(name).over(_preceding_rows_window(keys, "_block"))
            for name, agg in aggregates.items()
        }
    )
    return with_block_df.join(prefix_df, [*keys, "_block"])


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Column | str,
    **aggregates: AssociativeAggregate
) -> DataFrame:
    """Add each aggregate over the group's preceding rows, ordered by `block`, then `order`."""
    prefix_df = _with_block_prefix_aggregates(rows, keys, block, aggregates)
    block_window = _preceding_rows_window([*keys, "_block"], order)
    return prefix_df.withColumns(
        {
            name: agg.combine(F.col(name), agg.aggregate(agg.column).over(block_window))
            for name, agg in aggregates.items()
        }
    ).drop("_block")


def with_rank(
    rows: DataFrame,
    rank_column: str,
    keys: Sequence[str],
    block: Column,
    order: Column | str,
) -> DataFrame:
    """Add each row's rank in its group by `block`, then `order`. Ties behave as in SQL `RANK`."""
    prefix_df = _with_block_prefix_aggregates(
        rows, keys, block, {rank_column: total(F.lit(1))}
    )
    rank_in_block = F.rank().over(Window.partitionBy(*keys, "_block").orderBy(order))
    return prefix_df.withColumn(
        rank_column, F.zeroifnull(rank_column) + rank_in_block
    ).drop("_block")
