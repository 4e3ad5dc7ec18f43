"""Backfill unknown years and missing genres in the catalog from consensus values in deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    when,
    zeroifnull,
)

from cinetally.functions.evaluation import prevent_pushdown
from cinetally.functions.genres import NO_GENRES
from cinetally.functions.periods import known_year
from cinetally.functions.titles import title_key
from cinetally.operators.ingest import parse_catalog
from cinetally.operators.joins import lookup_join
from cinetally.sources.folders import require_absent
from cinetally.sources.scratch import checkpoint
from cinetally.sources.tables import write_table

# Wildcard join key for movies with an unknown year, which match delivered lines from any year.
_ANY_YEAR = 0


def backfill_catalog(
    movies: DataFrame, deliveries: DataFrame, output: str
) -> DataFrame:
    """Write the result of :func:`fill_missing_values` to a new table and return it."""
    require_absent(movies.sparkSession, output)
    return write_table(fill_missing_values(movies, deliveries), output)


def fill_missing_values(movies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fill missing years and genres, flagging changes in ``year_filled`` and ``genres_filled``.

    Each movie is matched to well-formed lines with the same title key and a known year, which must
    equal the movie's year if it has one. The movie is unchanged unless all matches agree on the
    year. If they do, that year replaces an unknown one, and missing genres are filled if all
    matches with genres have the same list. Complete rows pass through without a shuffle.
    """
    movies = movies.select("movie_id", "title", "year", "genres")
    year_missing = known_year(col("year")).isNull()
    genres_missing = ~_has_genres()
    needs_backfill = year_missing | genres_missing
    year_filled = year_missing & col("agreed_year").isNotNull()
    genres_filled = genres_missing & col("agreed_genres").isNotNull()
    filled = lookup_join(
        _with_join_keys(movies.filter(needs_backfill)),
        checkpoint(_compute_consensus_values(deliveries)),
        ["title_key", "key_year"],
        how="left",
    ).select(
        "movie_id",
        "title",
        when(year_filled, col("agreed_year")).otherwise(col("year")).alias("year"),
        when(genres_filled, col("agreed_genres"))
        .otherwise(col("genres"))
        .alias("genres"),
        year_filled.alias("year_filled"),
        genres_filled.alias("genres_filled"),
    )
    return filled.union(
        movies.filter(~needs_backfill).select("*", lit(False), lit(False))
    )


def _has_genres() -> Column:
    valid_genres = array_except("genres", lit([None, "", NO_GENRES]))
    return zeroifnull(array_size(valid_genres)) > 0


def _with_join_keys(movies: DataFrame) -> DataFrame:
    with_year_key = movies.withColumn(
        "key_year", coalesce(known_year(col("year")), lit(_ANY_YEAR))
    )
    return with_year_key.withColumn(
        "title_key", prevent_pushdown(title_key(col("title")))
    )


def _compute_consensus_values(deliveries: DataFrame) -> DataFrame:
    """Compute the unanimous year and genres per title key, within each year and across all years.

    Agreement is checked with ``min == max``, which allows partial aggregation in each task.
    """
    delivered_movies = _with_join_keys(
        parse_catalog(deliveries.select("value"), strict=False)
    )
    genres = when(_has_genres(), col("genres"))
    return (
        delivered_movies.filter(
            (col("title_key") != "") & (col("key_year") != _ANY_YEAR)
        )
        .withColumn("key_year", explode(array("key_year", lit(_ANY_YEAR))))
        .groupBy("title_key", "key_year")
        .agg(
            when(F.min("year") == F.max("year"), F.min("year")).alias("agreed_year"),
            when(F.min(genres) == F.max(genres), F.min(genres)).alias("agreed_genres"),
        )
        .filter(col("agreed_year").isNotNull())
    )
