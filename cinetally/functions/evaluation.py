"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_pushdown(expression: Column) -> Column:
    """Wrap ``expression`` to block predicate pushdown from later filters or joins on it.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of text parsing. Filters on a generator's output cannot be pushed down, and this
    generator yields exactly one row. Use it at most once per ``select``, at the top level.
    """
    return explode(array(expression))
