"""Fault injection for testing job recovery from a failure partway through a rewrite."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.sources.bucketed import BucketedTable
from courtlake.sources.rewrites import Rewrite
from courtlake.sources.warehouse import Warehouse


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


class _FaultInjectingTable(BucketedTable):
    def _publish(
        self, rewrite: Rewrite, repartitioned_df: DataFrame | None = None
    ) -> None:
        self._clear([max(rewrite.buckets)])
        raise InjectedFailure(f"in the middle of rewriting {self.name}")


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that raises `InjectedFailure` after a rewrite of `failing_table` clears a bucket.

    Transactional tables commit atomically, so no failure is injected for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        failing_table: str | None,
        **options: object,
    ):
        super().__init__(spark, database, **options)
        self._stop_in = failing_table

    def _plain_table_class(self, name: str) -> type[BucketedTable]:
        return _FaultInjectingTable if name == self._stop_in else BucketedTable
