"""Explode movies into one row per genre or title word. Other columns are passed through."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, explode, explode_outer, length, lower

from cinetally.functions.words import MIN_WORD_LENGTH, normalize_token, tokenize, words


def drop_empty_genres(movies: DataFrame) -> DataFrame:
    """Keep the movies whose ``genres`` array has at least one element."""
    return movies.filter(array_size("genres") > 0)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode ``genres`` into one ``genre`` row per non-null element, keeping duplicates."""
    # A plain explode makes Spark infer a size filter, which would parse each line's genres again.
    exploded = movies.withColumn("genre", explode_outer("genres"))
    return exploded.filter(col("genre").isNotNull())


def lowercase_genres(df: DataFrame, column: str = "genre") -> DataFrame:
    """Lowercase ``column`` using Unicode rules, without trimming it."""
    return df.withColumn(column, lower(column))


def genre_occurrences(movies: DataFrame) -> DataFrame:
    """Return one row per ``genre`` occurrence counted by the genre report."""
    return lowercase_genres(explode_genres(movies))


def explode_words(df: DataFrame, column: str = "title") -> DataFrame:
    """Tokenize ``column`` into one ``word`` row per token, without normalizing."""
    return df.withColumn("word", explode(tokenize(col(column))))


def normalize_words(df: DataFrame, column: str = "word") -> DataFrame:
    """Lowercase the tokens in ``column`` and remove everything but ASCII letters and digits."""
    return df.withColumn(column, normalize_token(col(column)))


def filter_min_length(
    df: DataFrame, column: str = "word", min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Keep the rows whose ``column`` has at least ``min_length`` characters."""
    return df.filter(length(column) >= min_length)


def word_occurrences(
    df: DataFrame, column: str = "title", min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return one row per ``word`` occurrence counted by the word report.

    Equivalent to chaining :func:`explode_words`, :func:`normalize_words` and
    :func:`filter_min_length`, but faster.
    """
    return df.withColumn("word", explode(words(col(column), min_length)))
