"""Data profiling queries for the export, based on sketches and other compact summaries."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analytics import summaries
from cinetally.plans import sql
from cinetally.sources.scratch import new_scratch_path
from cinetally.sources.tables import load_table, write_table


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per provider, then estimate distinct word and ID counts from the sketches."""
    sketches = summaries.build_provider_sketches(
        load_table(spark, data_dir, "catalog_lines")
    )
    stored_sketches = write_table(
        sketches, output or new_scratch_path(spark, "sketches")
    )
    return summaries.estimate_distinct_counts(stored_sketches)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the export's heavy-hitter title words without counting the full vocabulary."""
    return summaries.find_heavy_hitters(load_table(spark, data_dir, "catalog_lines"))


def approx_title_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title length percentiles for each provider."""
    return summaries.compute_title_length_percentiles(
        load_table(spark, data_dir, "catalog_lines")
    )


TITLE_LENGTH_QUANTILES_SQL = f"""
SELECT provider, len(lengths) AS line_count, lengths[-1] AS max_length,
       lengths[(line_count * 5 + 99) // 100] AS p05, lengths[(line_count * 50 + 99) // 100] AS p50,
       lengths[(line_count * 95 + 99) // 100] AS p95, lengths[(line_count * 99 + 99) // 100] AS p99
FROM (SELECT provider, list_sort(list(length(title)::INTEGER)) AS lengths
      FROM {sql.CATALOG} GROUP BY provider)
"""
