"""Top-k rows, ranks and percentiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number in ``rank_col``.

    Spark's window group limit optimization keeps only ``k`` rows per group and task before the
    shuffle, so a skewed group never lands whole in one task. If ``k`` exceeds the optimizer's
    threshold, a separate step first limits each group within each input partition.
    """

    def take_top_k(input_df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", spark_partition_id())
        df = take_top_k(with_partition_id, *keys, "_task").drop("_task", rank_col)
    return take_top_k(df, *keys).withColumn(rank_col, col(rank_col).cast("bigint"))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def rank_by_count(counts: DataFrame, key: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` to materialized ``counts``, ranking each group's rows by descending ``n``.

    Ties share a rank and leave gaps, as in SQL ``RANK``. Ranks are computed over the distinct
    counts, of which there are few even in a very large group.
    """
    histogram = counts.groupBy(key, "n").agg(count("*").alias("tied"))
    cumulative_count = F.sum("tied").over(Window.partitionBy(key).orderBy(desc("n")))
    ranks = histogram.select(
        key, "n", (cumulative_count - col("tied") + 1).alias(rank_col)
    )
    return counts.join(ranks, [key, "n"])


def with_percentiles(
    histogram: DataFrame, key: str, value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Add each group's exact percentiles of ``value`` to a histogram with counts in ``n``.

    ``percentiles`` maps output column names to percentages. This uses the nearest-rank method, so
    the median is the lower of two middle values. Null values are ignored. The windows hold one row
    per distinct value, not per observation.
    """
    window = Window.partitionBy(key)
    weight = when(col(value).isNotNull(), col("n"))
    cumulative = histogram.withColumns(
        {
            "_seen": F.sum(weight).over(window.orderBy(value)),
            "_all": F.sum(weight).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("_seen") * 100 >= col("_all") * percent
        return F.min(when(reaches_percentile, col(value))).over(window)

    columns = {name: percentile(percent) for name, percent in percentiles.items()}
    return cumulative.withColumns(columns).drop("_seen", "_all")
