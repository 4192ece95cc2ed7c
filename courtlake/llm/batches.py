"""Run NumPy code on a DataFrame in batches of bounded size.

A batch function takes an Arrow batch and returns the output columns in schema order. Texts are
never split, so a task's memory usage scales with `BYTES_PER_BATCH` plus its longest text.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtlake.llm.arrays import lengths_to_offsets, run_start_mask
from courtlake.runtime import unique_name

BYTES_PER_BATCH = 2**21

BatchFunction = Callable[[pa.RecordBatch], Sequence]
TaskFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes for batch functions, treating null as empty."""
    return F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b"")).alias(
        "text"
    )


def map_tasks(
    df: DataFrame, func: TaskFunction, schema: str, max_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Apply `func` to each partition's batches, each limited to about `max_bytes` of `text`."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _cut(batch, max_bytes)
        ):
            yield to_batch(columns, output_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str, max_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Apply `func` to each batch of `df`. Each call may return any number of rows."""
    return map_tasks(df, lambda batches: map(func, batches), schema, max_bytes)


def add_batch_columns(
    docs: DataFrame,
    func: BatchFunction,
    schema: str,
    *extra_cols: Column | str,
    max_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Add the columns that `func` computes for each row from `text` and `extra_cols`.

    Existing columns with the same names are replaced. All others stay in the JVM, unchanged.
    """
    output_schema = arrow_schema(schema)

    def process_batch(rows: pa.Array) -> pa.Array:
        chunks = _cut(pa.RecordBatch.from_struct_array(rows), max_bytes)
        results = [
            to_batch(func(chunk), output_schema).to_struct_array() for chunk in chunks
        ]
        return pa.chunked_array(results, pa.struct(output_schema)).combine_chunks()

    # Mark as nondeterministic so a filter on an output column doesn't evaluate the UDF twice.
    batch_udf = F.arrow_udf(
        process_batch, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_col = unique_name("result")
    result_df = docs.withColumn(
        result_col, batch_udf(F.struct(text_bytes(), *extra_cols))
    )
    return (
        result_df.drop(*output_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object. Workers deserialize it once and don't need this package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and per-row `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class _PickleByValue:
    """Wrapper that pickles an object with its class definition and unpickles as that object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _cut(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(batch.num_rows)
    if "text" in batch.schema.names:
        sizes = pc.binary_length(batch["text"]).to_numpy()
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // max_bytes))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)
