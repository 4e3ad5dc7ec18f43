"""Order-dependent operations that avoid moving a whole table or group into a single task.

Rows are range partitioned into slices of consecutive rows, which also splits a skewed key. Each
slice is processed independently, and a summary of one or two rows per slice then corrects the
results across slice boundaries. Only that summary is broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from cinetally.sources.scratch import checkpoint


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame as ``output_col``."""
    # The ids are consecutive only within a slice. Checkpointing fixes the slice boundaries.
    with_ids = checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    slices = with_ids.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_slice"))
    offsets = slices.select(
        "_slice", (last_row_number - col("last_id")).alias("_shift")
    )
    return with_ids.join(broadcast(offsets), "_slice").select(
        *sorted_df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def collapse_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Keep the first row of each run of consecutive, equal, non-null ``value`` within each ``key``.

    Adds ``run_no``, starting at 1 per key, and ``run_end``: the first ``order_by`` column of the
    row that ends the run, or null if the run is open. A null value ends a run without starting one.
    The ``order_by`` columns must be non-null and uniquely identify a row within its key.
    """
    if num_partitions is None:
        partitioned = df.repartitionByRange(key, *order_by)
    else:
        partitioned = df.repartitionByRange(num_partitions, key, *order_by)
    run_starts = checkpoint(
        _collapse_runs_within_slices(partitioned, key, order_by, value)
    )
    corrections = _slice_boundary_corrections(run_starts, key, order_by[0], value)
    continues_run = (col("_place") == 1) & col("_continues").eqNullSafe(True)
    return (
        run_starts.join(broadcast(corrections), [key, "_slice"], "left")
        .filter(col(value).isNotNull() & ~continues_run)
        .select(
            *df.columns,
            (col("run_no") + coalesce("_shift", lit(0))).alias("run_no"),
            coalesce("run_end", "_next_start").alias("run_end"),
        )
    )


def _collapse_runs_within_slices(
    df: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    """Keep the first row of each run, including null runs, treating each slice independently."""
    window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    equals_previous = col(value).eqNullSafe(lag(value).over(window))
    return (
        df.withColumn("_slice", spark_partition_id())
        .withColumns({"_place": row_number().over(window), "_repeats": equals_previous})
        .filter((col("_place") == 1) | ~col("_repeats"))
        .withColumns(
            {
                "run_no": count(value).over(window),
                "run_end": lead(order_by[0]).over(window),
            }
        )
        .drop("_repeats")
    )


def _slice_boundary_corrections(
    run_starts: DataFrame, key: str, start_col: str, value: str
) -> DataFrame:
    """Compute corrections for keys that span multiple slices, at most two rows per slice.

    ``_continues`` marks a slice whose first run began in an earlier slice, ``_shift`` is the offset
    for its run numbers, and ``_next_start`` is where its last run ends in a later slice.
    """
    # A key that spans a boundary is the smallest key of the slice after that boundary.
    boundary_keys = run_starts.groupBy("_slice").agg(F.min(key).alias(key)).select(key)
    slice_summaries = (
        run_starts.join(broadcast(boundary_keys), key, "left_semi")
        .groupBy(key, "_slice")
        .agg(
            min_by(value, "_place").alias("first_value"),
            max_by(value, "_place").alias("last_value"),
            F.min(start_col).alias("first_start"),
            F.min("run_end").alias("second_start"),
            F.max("run_no").alias("runs"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    continues_run = col("first_value").eqNullSafe(lag("last_value").over(key_window))
    already_counted = (col("_continues") & col("first_value").isNotNull()).cast("int")
    new_run_start = when(col("_continues"), col("second_start")).otherwise(
        col("first_start")
    )
    return slice_summaries.withColumn("_continues", continues_run).select(
        key,
        "_slice",
        "_continues",
        (F.sum(col("runs") - already_counted).over(key_window) - col("runs")).alias(
            "_shift"
        ),
        F.min(new_run_start).over(following_window).alias("_next_start"),
    )
