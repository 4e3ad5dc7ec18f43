"""Fuzzy matching of titles to a catalog, and of rare words to common ones, within one edit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, when

from cinetally.functions.evaluation import prevent_pushdown
from cinetally.functions.periods import UNKNOWN_YEAR, known_year
from cinetally.functions.titles import title_key
from cinetally.operators.counts import DEFAULT_THRESHOLD, count_by, word_counts
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import first_per_group
from cinetally.operators.spelling import one_edit_join
from cinetally.sources.scratch import checkpoint, checkpoint_by

_MATCH_KEY_COLUMNS = ["year", "title_key"]


def match_to_catalog(
    candidates: DataFrame, movies: DataFrame, id_column: str
) -> DataFrame:
    """Match each row of ``candidates`` to the catalog movie with the same year and closest title.

    ``distance`` is 0 for an exact title key match and 1 for a single insertion, deletion or
    substitution; ties go to the smallest ``movie_id``. Both are null for unmatched rows. Unknown
    years and empty keys never match. ``id_column`` identifies the candidates.
    """
    candidate_keys = checkpoint(
        candidates.select(id_column, _title_key_column(), "year")
    )
    key_matches = checkpoint(
        _with_matches(count_by(candidate_keys, *_MATCH_KEY_COLUMNS), movies)
    )
    matched = lookup_join(candidate_keys, key_matches, _MATCH_KEY_COLUMNS, "n", "left")
    return matched.select(id_column, "title_key", "year", "movie_id", "distance")


def find_unmatched_movies(
    deliveries: DataFrame, movies: DataFrame, min_providers: int = 2
) -> DataFrame:
    """Find films missing from the catalog that at least ``min_providers`` named providers delivered.

    A film is identified by title key and known year, and is missing if :func:`match_to_catalog`
    finds no match. ``first_line_id`` references a source line from which the film can be added.
    """
    dated = deliveries.filter(known_year(col("year")).isNotNull())
    key_stats = (
        _filter_matchable(
            dated.select("line_id", "provider", _title_key_column(), "year")
        )
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            count_distinct("provider").alias("provider_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(col("provider_count") >= min_providers)
    )
    return (
        _with_matches(key_stats, movies)
        .filter(col("movie_id").isNull())
        .select(key_stats.columns)
    )


def find_misspelled_words(
    movies: DataFrame, threshold: int = DEFAULT_THRESHOLD, min_ratio: int = 20
) -> DataFrame:
    """Find likely misspelled title words and suggest a ``correction`` from the word report.

    A correction is one edit away and at least ``min_ratio`` times as frequent. The most frequent
    candidate is chosen, and ties go to the smallest. Words with digits are never corrected.
    """
    counts = checkpoint(word_counts(movies, threshold=0)).filter(
        ~col("word").rlike(r"\d")
    )
    frequent_words = counts.filter(col("n") > threshold).toDF(
        "correction", "correction_n"
    )
    pairs = one_edit_join(counts, "word", frequent_words, "correction")
    likely_typos = pairs.filter(col("correction_n") >= min_ratio * col("n"))
    return first_per_group(likely_typos, ["word"], [desc("correction_n"), "correction"])


def _with_matches(match_keys: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``movie_id`` and ``distance`` to a table with one row per year and title key."""
    catalog = _checkpoint_by_match_key(
        _filter_matchable(movies.select("movie_id", _title_key_column(), "year"))
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.min("movie_id").alias("movie_id"))
    )
    joined = _checkpoint_by_match_key(
        match_keys.join(catalog, _MATCH_KEY_COLUMNS, "left")
    )
    unmatched = _filter_matchable(joined.filter(col("movie_id").isNull())).select(
        *_MATCH_KEY_COLUMNS
    )
    catalog_keys = catalog.withColumnRenamed("title_key", "stored_key")
    fuzzy_matches = (
        one_edit_join(unmatched, "title_key", catalog_keys, "stored_key", ["year"])
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(F.min("movie_id").alias("near_id"))
    )
    distance = when(col("movie_id").isNotNull(), 0).when(col("near_id").isNotNull(), 1)
    movie_id = coalesce("movie_id", "near_id")
    return joined.join(fuzzy_matches, _MATCH_KEY_COLUMNS, "left").select(
        *match_keys.columns, movie_id.alias("movie_id"), distance.alias("distance")
    )


def _checkpoint_by_match_key(df: DataFrame) -> DataFrame:
    """Checkpoint a table just grouped by match key, so that joins on the key do not reshuffle it."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint_by(df, _MATCH_KEY_COLUMNS, num_partitions)


def _title_key_column() -> Column:
    return prevent_pushdown(title_key(col("title"))).alias("title_key")


def _filter_matchable(df: DataFrame) -> DataFrame:
    return df.filter((col("year") != UNKNOWN_YEAR) & (col("title_key") != ""))
