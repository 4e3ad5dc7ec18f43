"""Per-partition NumPy execution via Arrow, for the few steps with no built-in Spark function."""

import inspect
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[..., Batches],
    schema: StructType | str,
    **kwargs: object
) -> DataFrame:
    """Call ``func(batches, **kwargs)`` on the Arrow batches of each partition.

    The function is pickled by value, so executors need NumPy and PyArrow but not this package. It
    may call other functions in its own module, but functions from elsewhere in the package must be
    passed in through ``kwargs``.
    """
    for function in filter(inspect.isfunction, [func, *kwargs.values()]):
        cloudpickle.register_pickle_by_value(inspect.getmodule(function))
    return df.mapInArrow(partial(func, **kwargs), schema)
