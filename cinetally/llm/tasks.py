"""Run this subpackage's Python functions on Arrow batches inside Spark tasks.

The code is pickled by value, so executors need its dependencies but not the package itself.
If the session has no byte limit for Arrow batches, a default is set; this does not affect results.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

# Python objects use several times more memory than Arrow, so limit the rows materialized at once.
_ROWS_PER_BATCH = 512
# Each batch is copied several times off-heap, and long texts fill Spark's default 64 MB batches.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def map_partitions(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs: object
) -> DataFrame:
    """Call ``func(batches, **kwargs)`` on the Arrow batches of each partition."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def map_tuples(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str, **kwargs: object
) -> DataFrame:
    """Like :func:`map_partitions`, for a function that consumes and yields tuples."""
    batch_func = to_batch_function(
        lambda batches: func(iter_tuples(batches), **kwargs), schema
    )
    return map_partitions(df, batch_func, schema)


def to_batch_function(
    func: Callable[[Batches], Iterable[tuple]], schema: str
) -> Callable[[Batches], Batches]:
    """Wrap a function that yields tuples so that it yields Arrow batches with the given schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        results = iter(func(batches))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return run


def map_text(text: Column, func: Callable[[str], object], return_type: str) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing nulls as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array) -> pa.Array:
        results = (
            [func(value or "") for value in chunk.to_pylist()]
            for chunk in _iter_slices(texts)
        )
        arrays = [pa.array(values, arrow_type) for values in results]
        return pa.chunked_array(arrays, arrow_type).combine_chunks()

    _prepare_workers(SparkSession.active())
    return arrow_udf(run, return_type)(text)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for chunk in _iter_slices(batch):
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def _iter_slices(
    data: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    return (
        data.slice(start, _ROWS_PER_BATCH)
        for start in range(0, len(data), _ROWS_PER_BATCH)
    )


def _prepare_workers(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
