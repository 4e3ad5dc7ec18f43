"""Report files: ``key<TAB>count`` lines sorted by key, without header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    substring_index,
    when,
)

from cinetally.sources.folders import require_absent

BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 2**33


def format_report_line(key: str) -> Column:
    """Format the ``key`` column and its count ``n`` as a tab-separated report line."""
    return concat(key, lit("\t"), col("n").cast("string")).alias("value")


def sort_for_report(
    counts: DataFrame, key: str, num_files: int | None = 1
) -> DataFrame:
    r"""Range-partition and sort counts by escaped ``key`` in UTF-8 byte order, one range per file.

    Keys are unchanged except for line breaks, which can only come from a stored table. These are
    escaped as ``\n`` or ``\r``, and counts are summed for keys that collide after escaping.
    If ``num_files`` is None, Spark partitions by data size, so a large report spans many files.
    """
    escaped_key = replace(col(key), lit("\n"), lit(r"\n"))
    escaped_key = replace(escaped_key, lit("\r"), lit(r"\r"))
    partition_args = [key] if num_files is None else [num_files, key]
    partitioned_df = counts.select(escaped_key.alias(key), "n").repartitionByRange(
        *partition_args
    )
    return (
        partitioned_df.groupBy(key).agg(F.sum("n").alias("n")).sortWithinPartitions(key)
    )


def write_counts(
    counts: DataFrame, key: str, path: str, num_files: int | None = 1
) -> None:
    """Sort counts with :func:`sort_for_report` and write them to ``path``, which must not exist.

    The output has at most ``num_files`` files, globally sorted when concatenated in name order.
    """
    write_ordered_counts(sort_for_report(counts, key, num_files), key, path)


def write_ordered_counts(sorted_counts: DataFrame, key: str, path: str) -> None:
    """Write counts that are already in report order, one file per partition.

    Readers strip a leading byte order mark (BOM) from each file, so if a file's first key starts
    with one, an extra BOM is prepended to preserve it.
    """
    require_absent(sorted_counts.sparkSession, path)
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_prefix = when(
        is_first_row & col(key).startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    sorted_counts.select(concat_ws("", bom_prefix, format_report_line(key))).write.text(
        path
    )


def read_counts(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a report into ``key`` and ``n`` columns."""
    return parse_counts(spark.read.text(path).select("value"), key)


def parse_counts(lines: DataFrame, key: str) -> DataFrame:
    """Parse report lines, replacing the ``value`` column with ``key`` and ``n``.

    Lines are split on the last tab, so keys may contain tabs. A line without an integer count
    fails the job, even if the count is never used.
    """
    line = col("value")
    count_text = substring_index(line, "\t", -1)
    count = count_text.try_cast("bigint")
    is_valid = (
        line.contains("\t") & count_text.rlike(r"\A[+-]?\d++\z") & count.isNotNull()
    )
    parse_error = raise_error(
        concat(lit("Report line without an integer count: "), line)
    )
    key_text = left(line, length(line) - length(count_text) - 1)
    return (
        lines.filter(when(is_valid, True).otherwise(parse_error))
        .withColumns({key: key_text, "n": count})
        .drop("value")
    )
