"""Write per-provider reports and merge them into catalog-wide reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    lit,
    regexp_replace,
    xxhash64,
)

from cinetally.jobs.reports import write_reports
from cinetally.operators.counts import (
    DEFAULT_THRESHOLD,
    count_by,
    is_listed,
    explode_report_entries,
)
from cinetally.operators.ingest import parse_catalog
from cinetally.sources.folders import require_absent
from cinetally.sources.reports import BYTE_ORDER_MARK, parse_counts, format_report_line


def write_provider_reports(lines: DataFrame, output: str) -> None:
    """Write each provider's three reports to ``provider=<name>/report=<report>`` partitions.

    No threshold is applied, because a word can be frequent overall without being frequent for any
    single provider. Malformed lines are skipped. Large reports are range-partitioned by key.
    Leading byte order marks in a key are escaped by doubling, since the reader may strip one.
    """
    require_absent(lines.sparkSession, output)
    entries = explode_report_entries(
        parse_catalog(lines, strict=False), keep=["provider"]
    )
    key_columns = ["provider", "report", "report_key"]
    escaped_line = regexp_replace(
        format_report_line("report_key"), rf"\G{BYTE_ORDER_MARK}", "$0$0"
    )
    (
        count_by(entries, *key_columns)
        .repartitionByRange(*key_columns)
        .withColumn("provider", _provider_folder_name(col("provider")))
        .sortWithinPartitions(*key_columns)
        .select("provider", "report", escaped_line.alias("value"))
        .write.partitionBy("provider", "report")
        .text(output)
    )


def merge_provider_reports(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    num_files: int | None = None,
) -> DataFrame:
    """Merge the output of :func:`write_provider_reports` into three reports under ``output``.

    Returns each key's total ``n``, the number of providers that report it, and the largest count
    from any single provider.
    """
    require_absent(spark, output)
    lines = spark.read.text(source)
    if not lines.inputFiles():
        # With no providers, partition discovery has no directories to infer this column from.
        lines = lines.withColumn("report", lit(None).cast("string"))
    unescaped_line = regexp_replace("value", rf"\G({BYTE_ORDER_MARK})\1?", "$1")
    merged = (
        parse_counts(lines.withColumn("value", unescaped_line), "report_key")
        .groupBy("report", "report_key")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("provider_count"),
            F.max("n").alias("largest_n"),
        )
        .filter(is_listed(col("n"), threshold))
    )
    return write_reports(merged, output, num_files=num_files)


def _provider_folder_name(provider: Column) -> Column:
    """Build a readable, filesystem-safe folder name with a hash suffix to avoid collisions."""
    sanitized_name = left(regexp_replace(provider, r"\W", "_"), lit(40))
    digest = F.hex(xxhash64(provider))
    return coalesce(concat(sanitized_name, lit("-"), digest), lit("unknown"))
