"""Import tables from a database written by another system, in any format Spark can read."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from courtlake.runtime import run_concurrently
from courtlake.schemas import APIS, GAME_KEY, PLAYER_SEASON_KEY
from courtlake.sources.table import Table
from courtlake.sources.warehouse import Warehouse


def import_database(warehouse: Warehouse, source: str) -> None:
    """Import the bronze, silver and gold tables in `source` whose names match the warehouse's.

    Only new rows are appended to silver, and only new keys to bronze and gold, so the import is
    idempotent and never overwrites a newer load. `source` is not modified.
    """
    spark = warehouse.spark
    keys_by_table = {
        **{warehouse.bronze(api): GAME_KEY for api in APIS},
        **dict.fromkeys(warehouse.silver.values()),
        warehouse.player_stats: PLAYER_SEASON_KEY,
    }
    source_names = {
        table: f"{source}.{table.name.rpartition('.')[2]}" for table in keys_by_table
    }
    tables_to_import = [
        table for table, name in source_names.items() if spark.catalog.tableExists(name)
    ]
    if not tables_to_import:
        raise ValueError(f"{source} has no bronze, silver or gold table")

    def import_table(table: Table) -> None:
        source_df = cast_to_schema(spark.table(source_names[table]), table.schema)
        if keys_by_table[table]:
            table.append_new_keys(
                source_df.dropDuplicates(list(keys_by_table[table])),
                keys_by_table[table],
            )
        else:
            table.append_distinct(source_df)

    run_concurrently(
        spark, *(partial(import_table, table) for table in tables_to_import)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of `df` to the types in `schema`.

    Per-batch schema inference may have stored a count as a string, or as a double with NaN for
    null. For integer columns, whole numbers are preserved and all other values become null.
    """
    source_schema = df.schema
    columns = []
    for field in schema:
        value = F.col(field.name)
        target_type = field.dataType
        if (
            isinstance(target_type, IntegralType)
            and source_schema[field.name].dataType != target_type
        ):
            decimal_value = value.try_cast("decimal(38, 18)")
            value = F.when(decimal_value % 1 == 0, decimal_value)
        columns.append(value.try_cast(target_type).alias(field.name))
    return df.select(*columns)
