"""Convert the catalog between text files and typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, posexplode

from cinetally.functions.lines import parse_movie_id
from cinetally.operators.ingest import drop_headers, format_catalog, parse_catalog
from cinetally.sources.tables import write_table
from cinetally.sources.text import read_lines, write_lines_with_header


def ingest_catalog(lines: DataFrame, output: str) -> DataFrame:
    """Parse raw lines into a new Parquet table and return it. Any malformed line fails the job."""
    return write_table(parse_catalog(lines), output)


def export_catalog(movies: DataFrame, output: str) -> DataFrame:
    """Export typed movies to new catalog files the report jobs can read, and return the lines."""
    write_lines_with_header(format_catalog(movies), output)
    exported_lines = drop_headers(read_lines(movies.sparkSession, output))
    return exported_lines.select(
        parse_movie_id(col("value")).alias("movie_id"), "value"
    )


def write_movie_genres(movies: DataFrame, output: str) -> DataFrame:
    """Write a new table with one row per movie and listed genre, and return it.

    ``genre_no`` is the 1-based position in the list, ``label`` the raw value and ``genre`` its
    lowercase form. Each file is sorted by genre to enable data skipping on genre filters;
    partitioning by genre would create small files for every misspelled label.
    """
    exploded = movies.select(
        "movie_id", "year", posexplode("genres").alias("place", "label")
    )
    movie_genres = exploded.filter(col("label").isNotNull()).select(
        "movie_id",
        "year",
        (col("place") + 1).alias("genre_no"),
        "label",
        lower("label").alias("genre"),
    )
    return write_table(movie_genres.sortWithinPartitions("genre"), output)
