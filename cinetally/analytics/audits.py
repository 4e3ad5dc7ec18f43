"""Audits for silent report errors: truncated text, incorrect years, duplicates and misspellings.

Audits of export lines skip malformed lines, which the delivery jobs report instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    stack,
    struct,
    substr,
    when,
)

from cinetally.analytics.genres import build_genre_baskets
from cinetally.functions.evaluation import prevent_pushdown
from cinetally.functions.lines import field_count, has_text_after
from cinetally.functions.periods import UNKNOWN_YEAR
from cinetally.functions.titles import extract_bracketed_year, extract_positional_year
from cinetally.functions.words import MIN_WORD_LENGTH
from cinetally.matching.genre_terms import with_nearest_term
from cinetally.operators.baskets import item_counts
from cinetally.operators.counts import count_by
from cinetally.operators.ingest import (
    filter_well_formed,
    parse_catalog,
    split_fields,
    strip_quotes,
)
from cinetally.operators.joins import lookup_join
from cinetally.operators.terms import explode_words, normalize_words
from cinetally.sources.scratch import checkpoint


def find_extra_fields(lines: DataFrame) -> DataFrame:
    """Return lines with text after the third field, which the reports ignore.

    The usual cause is an unquoted comma, which also shifts part of the title into the genre field.
    """
    line = col("value")
    raw_columns = ["raw_id", "raw_title", "raw_genres"]
    return split_fields(
        filter_well_formed(lines.filter(has_text_after(line, 3)))
    ).select(
        "file_name",
        "line_no",
        *raw_columns,
        substr(line, length(concat_ws(",", *raw_columns)) + 2).alias("ignored_text"),
        field_count(line).alias("field_count"),
    )


def find_year_mismatches(lines: DataFrame) -> DataFrame:
    """Return lines whose reported year differs from the year in the title's parentheses.

    ``finding`` is ``missed`` when the report parsed no year, ``unbracketed`` when the title has no
    year in parentheses, and ``conflict`` when both years exist but differ.
    """
    year = col("year")
    bracket_year = col("bracket_year").cast("string")
    finding = (
        when(year == UNKNOWN_YEAR, when(bracket_year.isNotNull(), "missed"))
        .when(bracket_year.isNull(), "unbracketed")
        .when(year != bracket_year, "conflict")
    )
    findings = _extract_year_variants(lines).withColumn("finding", finding)
    return findings.filter(col("finding").isNotNull())


def reconcile_year_counts(lines: DataFrame) -> DataFrame:
    """Compare each ``year``'s reported count with its count based on the year in parentheses.

    ``confirmed_n`` counts the lines where both years agree. For year ``0``, it counts the lines
    where neither method finds a year.
    """
    counts = count_by(_extract_year_variants(lines), "year", "bracket_year")
    bracket_year = coalesce(col("bracket_year").cast("string"), lit(UNKNOWN_YEAR))
    zero = lit(0).cast("bigint")
    confirmed_n = when(col("year") == bracket_year, col("n")).otherwise(zero)
    count_columns = ["reported_n", "corrected_n", "confirmed_n"]
    unpivoted = stack(
        lit(2), "year", "n", zero, confirmed_n, bracket_year, zero, "n", zero
    )
    totals = [F.sum(name).alias(name) for name in count_columns]
    return (
        counts.select(unpivoted.alias("year", *count_columns))
        .groupBy("year")
        .agg(*totals)
    )


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return movie ids that appear on multiple lines, with the location of the first occurrence.

    ``version_count`` is 1 for exact duplicates and greater when the records conflict. A cheap count
    by id runs first, so the distinct counts over full records only run on duplicate ids.
    """
    movies = parse_catalog(lines, strict=False)
    duplicate_ids = checkpoint(count_by(movies, "movie_id").filter(col("n") > 1))
    return (
        lookup_join(movies, duplicate_ids, ["movie_id"], "n", "left_semi")
        .groupBy("movie_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            count_distinct("title", "year", "genres").alias("version_count"),
            F.min(struct("file_name", "line_no")).alias("first"),
        )
        .withColumn("first_file", col("first.file_name"))
        .withColumn("first_line_no", col("first.line_no"))
        .drop("first")
    )


def find_unknown_genres(
    movies: DataFrame, terms: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return genres missing from the vocabulary, with the nearest term as a ``suggestion``."""
    labels = item_counts(build_genre_baskets(movies)).toDF("genre", "n")
    unknown = labels.join(terms, labels.genre == terms.term, "left_anti")
    return with_nearest_term(unknown, terms, max_distance).withColumnRenamed(
        "term", "suggestion"
    )


def audit_non_ascii_tokens(movies: DataFrame) -> DataFrame:
    """Show how the word report normalizes each title token that contains a non-ASCII character.

    ``kept`` indicates whether the normalized word is long enough to be counted. ``plain_n`` counts
    occurrences of ASCII-only tokens that normalize to the same word and are counted with it.
    """
    counts = count_by(explode_words(movies.select("title")), "word")
    tokens = normalize_words(counts.withColumn("token", col("word")))
    is_ascii = length("token") == octet_length("token")
    is_kept = length("word") >= MIN_WORD_LENGTH
    # Non-Latin tokens all normalize to an empty string, so partition them by token to avoid skew.
    word_window = Window.partitionBy(when(is_kept, col("word")).otherwise(col("token")))
    ascii_n = F.sum(when(is_ascii, col("n")).otherwise(0)).over(word_window)
    audited = tokens.select(
        "token", "word", is_kept.alias("kept"), "n", ascii_n.alias("plain_n")
    )
    return audited.filter(~is_ascii)


def _extract_year_variants(lines: DataFrame) -> DataFrame:
    """Return each movie line's source location, ``full_title``, ``year`` and ``bracket_year``."""
    titles = strip_quotes(split_fields(filter_well_formed(lines)), "raw_title").select(
        "file_name", "line_no", col("raw_title").alias("full_title")
    )
    title = col("full_title")
    years = struct(
        extract_positional_year(title).alias("year"),
        extract_bracketed_year(title).alias("bracket_year"),
    )
    return titles.withColumn("years", prevent_pushdown(years)).select(
        *titles.columns, "years.*"
    )
