"""Tables backed by a transactional format (Delta or Iceberg) provided by the cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.frames import union_all
from courtlake.sources.buckets import Scope, get_bucket_layout, bucket_year
from courtlake.sources.table import Table

TRANSACTIONAL_FORMATS = ("delta", "iceberg")


class TransactionalTable(Table):
    """Table with single-statement writes. The format handles atomicity and file maintenance."""

    def read(self, season_year: int | None = None) -> DataFrame:
        rows = self.spark.table(self.name) if self.exists() else self._no_rows()
        if season_year is not None:
            rows = rows.filter(
                bucket_year(get_bucket_layout(self.schema.names)) == season_year
            )
        return self._own_columns(rows)

    def _definition(self) -> str:
        return f"({self.schema.toDDL()}) USING {self._format}"

    def _candidates(self, scope: Scope, keys: Sequence[str]) -> DataFrame:
        return self.read()

    def _insert(self, rows: DataFrame) -> None:
        self._own_columns(rows).writeTo(self.name).append()

    def _replace_all(self, rows: DataFrame) -> None:
        self._own_columns(rows).writeTo(self.name).overwrite(F.lit(True))

    def _replace_keys(
        self, rows: DataFrame, keys: Sequence[str], scope: Scope, skip_unchanged: bool
    ) -> None:
        deletes = scope.rows.selectExpr(*keys, "true AS _withdraws").distinct()
        inserts = rows.selectExpr(*self.schema.names, "false AS _withdraws")
        join_condition = " AND ".join(f"stored.{key} = changes.{key}" for key in keys)
        self.spark.sql(
            f"""MERGE INTO {self.name} AS stored USING {{changes}} AS changes
                ON changes._withdraws AND {join_condition}
                WHEN MATCHED THEN DELETE
                WHEN NOT MATCHED AND NOT changes._withdraws
                THEN INSERT ({", ".join(self.schema.names)})
                VALUES ({", ".join(f"changes.{name}" for name in self.schema.names)})""",
            changes=union_all([deletes, inserts]),
        )
