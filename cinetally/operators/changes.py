"""Apply a change log of upserts and deletes to the catalog.

Changes can arrive late, duplicated and out of order. Only the latest change per movie applies,
ordered by ``changed_at`` and then ``change_id``. It replaces all existing rows of that movie.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cinetally.functions.periods import to_utc_date
from cinetally.operators.counts import sum_by
from cinetally.operators.joins import lookup_join, semi_join_movies, anti_join_movies
from cinetally.operators.ordering import collapse_runs
from cinetally.operators.ranking import first_per_group
from cinetally.operators.terms import genre_occurrences
from cinetally.sources.scratch import checkpoint

RECORD_COLUMNS = ("title", "year", "genres")


def latest_changes(changes: DataFrame, *within: str) -> DataFrame:
    """Return the latest change per movie and optional ``within`` columns, including deletes."""
    newest_first = [desc("changed_at"), desc("change_id")]
    return first_per_group(changes, ["movie_id", *within], newest_first)


def merge_latest_changes(movies: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the materialized ``latest`` changes into ``movies``, keeping deletes as tombstones."""
    unchanged = anti_join_movies(movies, latest).withColumn("is_delete", lit(False))
    return unchanged.unionByName(latest, allowMissingColumns=True)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop delete rows and return the movie columns with their source ``change_id``."""
    return df.filter(~col("is_delete")).select("movie_id", *RECORD_COLUMNS, "change_id")


def apply_changes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the catalog. ``change_id`` is null for movies with no change."""
    existing = movies.select("movie_id", *RECORD_COLUMNS)
    return drop_tombstones(
        merge_latest_changes(existing, checkpoint(latest_changes(changes)))
    )


def preview_changes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Report the effect of :func:`apply_changes` per changed movie, without building the catalog.

    The ``outcome`` is ``inserted``, ``updated``, ``unchanged``, ``deleted``, or ``ignored`` for the
    delete of an unknown id. ``stored_rows`` is the number of rows the change would replace.
    """
    latest = checkpoint(latest_changes(changes))
    record = struct(*RECORD_COLUMNS)
    existing = (
        semi_join_movies(movies, latest)
        .groupBy("movie_id")
        .agg(count("*").alias("n"), F.min(record).alias("stored"))
    )
    existing_count = zeroifnull("n")
    outcome = (
        when(col("is_delete"), when(existing_count > 0, "deleted").otherwise("ignored"))
        .when(existing_count == 0, "inserted")
        .when((existing_count == 1) & (col("stored") == record), "unchanged")
        .otherwise("updated")
    )
    return latest.join(existing, "movie_id", "left").select(
        "movie_id",
        "change_id",
        outcome.alias("outcome"),
        existing_count.alias("stored_rows"),
    )


def build_version_history(
    changes: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each changed movie, with ``valid_from`` and ``valid_to``.

    Versions are numbered from 1. An update identical to the current record creates no version. A
    delete closes the current version without opening another. ``valid_to`` is null for a version
    that is still current.
    """
    record = when(~col("is_delete"), struct(*RECORD_COLUMNS)).alias("record")
    deduped = changes.select("movie_id", "changed_at", "change_id", record).distinct()
    runs = collapse_runs(
        deduped, "movie_id", ["changed_at", "change_id"], "record", num_partitions
    )
    return runs.select(
        "movie_id",
        col("run_no").alias("version_no"),
        "change_id",
        "record.*",
        col("changed_at").alias("valid_from"),
        col("run_end").alias("valid_to"),
    )


def daily_genre_counts(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the genre report as of the end of each UTC day from the first change to the last.

    The reports are running totals of each genre's daily net delta, which avoids building a
    catalog snapshot per day.
    """
    dated_changes = changes.withColumn("day", to_utc_date(col("changed_at")))
    genres = when(~col("is_delete"), col("genres"))
    # A movie has at most one row per calendar day in this window, however often it changed.
    movie_window = Window.partitionBy("movie_id").orderBy("day")
    daily_changes = checkpoint(
        latest_changes(dated_changes, "day").select(
            "movie_id",
            "day",
            genres.alias("genres"),
            lag(genres).over(movie_window).alias("replaced_genres"),
            (row_number().over(movie_window) == 1).alias("is_first"),
        )
    )
    genre_window = Window.partitionBy("genre").orderBy("day")
    last_day = daily_changes.agg(F.max("day")).scalar()
    spans = _daily_genre_deltas(movies, daily_changes).select(
        "genre",
        "day",
        date_sub(lead("day").over(genre_window), 1).alias("until"),
        F.sum("n").over(genre_window).alias("n"),
    )
    days = sequence("day", coalesce("until", last_day))
    return spans.filter(col("n") > 0).select(
        explode(days).alias("report_date"), "genre", "n"
    )


def _daily_genre_deltas(movies: DataFrame, daily_changes: DataFrame) -> DataFrame:
    """Compute the net delta ``n`` per ``genre`` and ``day``, adding ``movies`` on the first day."""
    first_day = daily_changes.agg(F.min("day")).scalar().alias("day")
    first_changes = daily_changes.filter("is_first").select("movie_id", "day")
    added = lit(1).alias("n")
    removed = lit(-1).alias("n")
    deltas = (
        movies.select(first_day, "genres", added)
        .union(
            lookup_join(movies, first_changes, ["movie_id"]).select(
                "day", "genres", removed
            )
        )
        .union(daily_changes.select("day", "genres", added))
        .union(daily_changes.select("day", "replaced_genres", removed))
    )
    return sum_by(genre_occurrences(deltas), "genre", "day")
