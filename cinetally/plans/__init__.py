"""Ready-to-run queries over a directory of the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also
accept an ``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, a constant next to it holds the DuckDB equivalent. This
reference SQL is not optimized for scale; the tests compare the query's result against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public DataFrame-returning functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
