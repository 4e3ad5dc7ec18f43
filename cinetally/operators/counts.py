"""Aggregations for the genre, year and word reports.

Each report is a single aggregation. Spark runs a partial aggregation before the shuffle, so even
a heavily skewed key costs only one shuffled row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode_outer, lit, lower, when

from cinetally.functions.periods import UNKNOWN_YEAR
from cinetally.functions.words import MIN_WORD_LENGTH, words
from cinetally.operators.terms import genre_occurrences, word_occurrences

# A word is reported only if its count exceeds this threshold.
DEFAULT_THRESHOLD = 100
# Maps each report name to its key column.
REPORT_KEYS = {"genres": "genre", "years": "year", "words": "word"}
REPORTS = tuple(REPORT_KEYS)
REPORT_SCHEMA = "report string, report_key string, n bigint"


def count_by(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by ``keys`` and return the row count as ``n``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_by(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Group by ``keys`` and sum the counts in ``n``."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def total(counts: DataFrame) -> Column:
    """Return the sum of ``n`` as a scalar subquery."""
    return counts.agg(F.sum("n")).scalar()


def filter_counts_above(
    counts: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the counts that are strictly greater than ``threshold``."""
    return counts.filter(col("n") > threshold)


def sort_by_key(counts: DataFrame, key: str) -> DataFrame:
    """Sort a report by the UTF-8 bytes of its key. Years sort as text: ``2013`` before ``999``."""
    return counts.orderBy(key)


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count occurrences of each lowercased ``genre``, including duplicates within a movie."""
    return count_by(genre_occurrences(movies), "genre")


def year_counts(movies: DataFrame) -> DataFrame:
    """Count movies per ``year`` string. Null years are counted under ``0``."""
    return count_by(movies, _reported_year().alias("year"))


def word_counts(
    rows: DataFrame,
    column: str = "title",
    min_length: int = MIN_WORD_LENGTH,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count each ``word`` in a text column, keeping counts greater than ``threshold``."""
    counts = count_by(word_occurrences(rows, column, min_length), "word")
    return filter_counts_above(counts, threshold)


def explode_report_entries(
    movies: DataFrame, reports: Sequence[str] = REPORTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode movies into one ``report``, ``report_key`` row per occurrence the reports count.

    Counting these rows produces several reports from one scan and one shuffle. The columns in
    ``keep`` are passed through.
    """
    keys_by_report = {
        "genres": col("genres"),
        "years": array(_reported_year()),
        "words": words(col("title")),
    }
    key = col("report_key")
    return (
        movies.select(
            *keep, *[keys_by_report[report].alias(report) for report in reports]
        )
        .unpivot(list(keep), list(reports), "report", "keys")
        .select(*keep, "report", explode_outer("keys").alias("report_key"))
        .filter(key.isNotNull())
        .withColumn(
            "report_key", when(col("report") == "genres", lower(key)).otherwise(key)
        )
    )


def is_listed(count: Column, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """Check whether ``count`` qualifies a key for the report named in the ``report`` column."""
    return count > when(col("report") == "words", max(threshold, 0)).otherwise(0)


def report_counts(
    movies: DataFrame,
    reports: Sequence[str] = REPORTS,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the given reports as one DataFrame of ``report``, ``report_key`` and ``n``."""
    counts = count_by(explode_report_entries(movies, reports), "report", "report_key")
    return counts.filter(is_listed(col("n"), threshold))


def _reported_year() -> Column:
    return coalesce("year", lit(UNKNOWN_YEAR))
