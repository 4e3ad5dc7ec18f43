"""Streaming jobs that run until all available input is processed.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.ingest import flatten_genres
from cinetally.plans import sql
from cinetally.sources.folders import write_once
from cinetally.sources.scratch import new_scratch_path
from cinetally.sources.tables import load_table, stream_table
from cinetally.sources.text import stream_lines, write_lines
from cinetally.streaming.deliveries import (
    CatalogIngest,
    DailyGenreArrivals,
    ThresholdCrossings,
    TrendingWords,
)
from cinetally.streaming.edits import CatalogUpsert, LiveCounts
from cinetally.streaming.reports import CatalogReports


def stream_catalog_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest delivered lines into a typed table exactly once, quarantining malformed lines."""
    deliveries = stream_table(spark, data_dir, "incoming_lines")
    return flatten_genres(
        CatalogIngest(deliveries, output or new_scratch_path(spark, "ingest")).run()
    )


STREAM_CATALOG_INGEST_SQL = f"""
SELECT line_id, provider, sent_at, movie_id, title, year, {sql.FLAT_GENRES}
FROM {sql.DELIVERED_MOVIES}
"""


def stream_catalog_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the three reports from ``landing``, a folder seeded with the export."""
    output = output or new_scratch_path(spark, "live-reports")
    export = load_table(spark, data_dir, "catalog_lines")
    write_once(spark, f"{output}/landing", lambda path: write_lines(export, path))
    return CatalogReports(stream_lines(spark, f"{output}/landing"), output).run()


def stream_daily_genre_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count delivered movies by sent date and genre, with late arrivals counted separately."""
    deliveries = stream_table(spark, data_dir, "incoming_lines")
    return DailyGenreArrivals(
        deliveries, output or new_scratch_path(spark, "arrivals")
    ).run()


STREAM_DAILY_GENRE_ARRIVALS_SQL = f"""
SELECT sent_date, genre, count(*) FILTER (NOT is_late) AS on_time_n,
       count(*) FILTER (is_late) AS late_n
FROM (SELECT make_timestamp(epoch_us(coalesce(sent_at, received_at)))::DATE AS sent_date,
             coalesce(received_at > sent_at + INTERVAL 24 HOURS, false) AS is_late,
             lower(unnest(genres)) AS genre
      FROM {sql.DELIVERED_MOVIES})
GROUP BY sent_date, genre
"""


def stream_trending_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the ten most frequent title words in each seven-day sliding window of deliveries."""
    deliveries = stream_table(spark, data_dir, "incoming_lines")
    return TrendingWords(
        deliveries, output or new_scratch_path(spark, "trending")
    ).run()


_DELIVERED_WORDS = (
    f"(SELECT *, unnest({sql.words('title')}) AS word FROM {sql.DELIVERED_MOVIES})"
)
STREAM_TRENDING_WORDS_SQL = f"""
SELECT to_timestamp(first_day * 86400) AS window_start, word, count(*) AS n,
       row_number() OVER (PARTITION BY first_day ORDER BY count(*) DESC, word) AS word_rank
FROM (SELECT word, floor(epoch(sent_at) / 86400) - unnest(range(7)) AS first_day
      FROM {_DELIVERED_WORDS} WHERE sent_at IS NOT NULL)
GROUP BY first_day, word QUALIFY word_rank <= 10
"""


def stream_word_threshold_crossings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record when each title word crossed the report threshold and which line triggered it."""
    deliveries = stream_table(spark, data_dir, "incoming_lines")
    return ThresholdCrossings(
        deliveries, output or new_scratch_path(spark, "crossings")
    ).run()


STREAM_WORD_THRESHOLD_CROSSINGS_SQL = f"""
SELECT word, min(received_at) OVER (PARTITION BY word) AS first_seen_at,
       received_at AS crossed_at, line_id AS crossed_line_id, count(*) OVER (PARTITION BY word) AS n
FROM {_DELIVERED_WORDS}
QUALIFY row_number() OVER (PARTITION BY word ORDER BY received_at, line_id) = 101
"""


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply upserts and deletes from the change stream to a stored copy of the in-house catalog."""
    movies = load_table(spark, data_dir, "movies")
    changes = stream_table(spark, data_dir, "movie_changes")
    job = CatalogUpsert(
        movies, changes, output or new_scratch_path(spark, "live-catalog")
    )
    return flatten_genres(job.run())


def stream_live_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the in-house catalog's genre and year counts from the change stream."""
    movies = load_table(spark, data_dir, "movies")
    changes = stream_table(spark, data_dir, "movie_changes")
    return LiveCounts(
        movies, changes, output or new_scratch_path(spark, "live-counts")
    ).run()


STREAM_LIVE_COUNTS_SQL = f"""
WITH edited AS {sql.CHANGED_CATALOG}
SELECT * FROM ({sql.reports("edited")}) WHERE report <> 'words'
"""
