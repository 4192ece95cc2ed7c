"""DataFrame utility functions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def has_rows(df: DataFrame) -> bool:
    """Return whether `df` has any rows. Unlike `isEmpty`, this doesn't launch a task per split."""
    return bool(df.selectExpr("1").take(1))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the union replaces a chain of full outer joins with a single shuffle, and partial
    aggregation prevents skew from hot keys.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
