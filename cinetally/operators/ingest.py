"""Parse raw lines in a ``value`` column into typed movie records, and serialize them back.

Nothing here shuffles, and columns other than ``value`` are passed through.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    replace,
    when,
)

from cinetally.functions.genres import NO_GENRES, genre_list, join_genres
from cinetally.functions.lines import (
    HEADER_PREFIX,
    QUOTE,
    malformed_reason,
    extract_field,
    extract_id_field,
    is_header,
    is_malformed,
    is_movie,
    to_csv_field,
)
from cinetally.functions.periods import UNKNOWN_YEAR
from cinetally.functions.titles import extract_positional_year, without_year


def drop_headers(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop every line that starts with ``prefix``. Null lines are kept for validation."""
    line = col("value")
    return lines.filter(line.isNull() | ~is_header(line, prefix))


def validate_rows(lines: DataFrame) -> DataFrame:
    """Pass movies and headers through, and fail the job on any other line, quoting it in the error.

    The check is a filter because Spark would prune it from a projection: no report reads the id,
    but an invalid id must still fail every report.
    """
    line = col("value")
    message = concat(lit("Malformed catalog line ("), malformed_reason(line), lit(")"))
    error = raise_error(concat_ws(": ", message, line))
    return lines.filter(when(is_malformed(line), error).otherwise(True))


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Keep the well-formed movie lines, dropping headers and malformed lines."""
    return lines.filter(is_movie(col("value")))


def filter_malformed(lines: DataFrame) -> DataFrame:
    """Keep the lines that would fail validation, and add a ``reason`` column."""
    line = col("value")
    return lines.filter(is_malformed(line)).withColumn("reason", malformed_reason(line))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the first three raw fields of well-formed lines as columns. Extra fields are ignored."""
    line = col("value")
    return lines.withColumns(
        {
            "raw_id": extract_id_field(line),
            "raw_title": extract_field(line, 2),
            "raw_genres": extract_field(line, 3),
        }
    )


def strip_quotes(rows: DataFrame, column: str = "title") -> DataFrame:
    """Remove all double quotes from ``column``, including embedded ones."""
    return rows.withColumn(column, replace(column, lit(QUOTE), lit("")))


def extract_year(rows: DataFrame, column: str = "title") -> DataFrame:
    """Add ``year``, extracted from the end of the title in ``column``."""
    return rows.withColumn("year", extract_positional_year(col(column)))


def strip_year(rows: DataFrame, column: str = "title") -> DataFrame:
    """Remove the row's ``year`` and its parentheses from the title in ``column``."""
    return rows.withColumn(column, without_year(col(column), col("year")))


def split_genres(rows: DataFrame, column: str = "raw_genres") -> DataFrame:
    """Split the genre field in ``column`` into a ``genres`` array."""
    return rows.withColumn("genres", genre_list(col(column)))


def parse_catalog(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse ``value`` into ``movie_id``, ``title``, ``year`` and ``genres``, skipping headers.

    Malformed lines fail the job, or are skipped if ``strict=False``.
    """
    return parse_movies(
        drop_headers(validate_rows(lines)) if strict else filter_well_formed(lines)
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse lines like :func:`parse_catalog`, assuming they are already well-formed."""
    passthrough_columns = [name for name in lines.columns if name != "value"]
    movie_id = col("raw_id").try_cast("bigint").alias("movie_id")
    return (
        split_fields(lines)
        .withColumnRenamed("raw_title", "title")
        .transform(strip_quotes)
        .transform(extract_year)
        .transform(strip_year)
        .transform(split_genres)
        .select(*passthrough_columns, movie_id, "title", "year", "genres")
    )


def format_catalog(movies: DataFrame) -> DataFrame:
    """Serialize movies, which may contain nulls, to well-formed lines in a ``value`` column."""
    year = col("year")
    year_suffix = when(year != UNKNOWN_YEAR, concat(lit(" ("), year, lit(")")))
    genres = coalesce(nullif(join_genres(col("genres")), lit("")), lit(NO_GENRES))
    formatted = movies.select(
        col("movie_id").cast("string").alias("id"),
        concat_ws("", "title", year_suffix).alias("title"),
        genres.alias("genres"),
    )
    line = concat_ws(",", "id", to_csv_field(col("title")), to_csv_field(col("genres")))
    return formatted.select(line.alias("value"))


def flatten_genres(rows: DataFrame) -> DataFrame:
    """Replace the ``genres`` array with a string and ``genre_count``, for tools without arrays.

    The count distinguishes arrays that serialize to the same string, such as ``[]`` and ``[""]``.
    """
    genres_index = rows.columns.index("genres")
    return rows.select(
        *rows.columns[:genres_index],
        join_genres(col("genres")).alias("genres"),
        array_size("genres").cast("bigint").alias("genre_count"),
        *rows.columns[genres_index + 1 :],
    )
