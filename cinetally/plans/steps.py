"""Intermediate results for each step of the report jobs.

Use these to trace an incorrect count to the step that caused it, by source file and line number.
"""

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import counts, ingest, terms
from cinetally.operators.ordering import add_row_numbers
from cinetally.plans import sql
from cinetally.plans.reports import GENRE_REPORT_SQL, YEAR_REPORT_SQL
from cinetally.sources.reports import read_counts, write_counts
from cinetally.sources.scratch import new_scratch_path
from cinetally.sources.tables import load_table
from cinetally.sources.text import read_lines, write_lines

_LINE_KEY_COLUMNS = ("file_name", "line_no")


def text_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export as text files and read the lines back the way the jobs do."""
    output = output or new_scratch_path(spark, "export")
    write_lines(_lines(spark, data_dir), output)
    return read_lines(spark, output)


TEXT_LINES_SQL = "SELECT value FROM catalog_lines"


def lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines with header rows removed."""
    return ingest.drop_headers(_lines(spark, data_dir))


LINES_WITHOUT_HEADERS_SQL = """
SELECT file_name, line_no, value FROM catalog_lines WHERE NOT starts_with(value, 'movieId,')
"""


def validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines. A malformed line fails the query with an error that identifies it."""
    return ingest.validate_rows(_lines(spark, data_dir))


VALIDATED_LINES_SQL = f"""
SELECT file_name, line_no, value FROM {sql.checked_lines("catalog_lines")} WHERE reason IS NULL
"""


def raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie line into its raw ID, title and genres fields."""
    movie_lines = ingest.drop_headers(validated_lines(spark, data_dir))
    return ingest.split_fields(movie_lines).drop("value")


RAW_FIELDS_SQL = (
    f"SELECT file_name, line_no, raw_id, raw_title, raw_genres FROM {sql.CATALOG}"
)


def unquoted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title with double quotes removed."""
    titles = raw_fields(spark, data_dir).select(*_LINE_KEY_COLUMNS, "raw_title")
    return ingest.strip_quotes(titles.withColumnRenamed("raw_title", "title"))


UNQUOTED_TITLES_SQL = (
    f"SELECT file_name, line_no, full_title AS title FROM {sql.CATALOG}"
)


def extracted_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title with the year extracted from its suffix."""
    return ingest.extract_year(unquoted_titles(spark, data_dir))


EXTRACTED_YEARS_SQL = (
    f"SELECT file_name, line_no, full_title AS title, year FROM {sql.CATALOG}"
)


def titles_without_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title with its year stripped."""
    return ingest.strip_year(extracted_years(spark, data_dir))


TITLES_WITHOUT_YEARS_SQL = f"SELECT file_name, line_no, title, year FROM {sql.CATALOG}"


def genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw genres field alongside its parsed genres."""
    fields = raw_fields(spark, data_dir).select(*_LINE_KEY_COLUMNS, "raw_genres")
    return ingest.flatten_genres(ingest.split_genres(fields))


GENRE_LISTS_SQL = (
    f"SELECT file_name, line_no, raw_genres, {sql.FLAT_GENRES} FROM {sql.CATALOG}"
)


def parsed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed movie record."""
    return ingest.flatten_genres(_movies(spark, data_dir))


PARSED_MOVIES_SQL = f"""
SELECT file_name, line_no, movie_id, title, year, {sql.FLAT_GENRES} FROM {sql.CATALOG}
"""


def movies_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with at least one genre, which contribute to the genre report."""
    return ingest.flatten_genres(terms.drop_empty_genres(_movies(spark, data_dir)))


MOVIES_WITH_GENRES_SQL = f"SELECT * FROM ({PARSED_MOVIES_SQL}) WHERE genre_count > 0"


def genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed genre, before normalization."""
    return terms.explode_genres(_movies(spark, data_dir)).select(
        *_LINE_KEY_COLUMNS, "genre"
    )


GENRE_LABELS_SQL = (
    f"SELECT file_name, line_no, unnest(genres) AS genre FROM {sql.CATALOG}"
)


def lowercase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed genre, lowercased for counting."""
    return terms.lowercase_genres(genre_labels(spark, data_dir))


LOWERCASE_LABELS_SQL = (
    f"SELECT file_name, line_no, lower(genre) AS genre FROM ({GENRE_LABELS_SQL})"
)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title token, before normalization."""
    return terms.explode_words(_movies(spark, data_dir)).select(
        *_LINE_KEY_COLUMNS, "word"
    )


TITLE_TOKENS_SQL = f"""
SELECT file_name, line_no, unnest({sql.tokens("title")}) AS word FROM {sql.CATALOG}
"""


def normalized_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title token, normalized to lowercase ASCII letters and digits."""
    return terms.normalize_words(title_tokens(spark, data_dir))


NORMALIZED_WORDS_SQL = f"""
SELECT file_name, line_no, {sql.normalize_token("word")} AS word FROM ({TITLE_TOKENS_SQL})
"""


def counted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title word that meets the minimum length."""
    return terms.filter_min_length(normalized_words(spark, data_dir))


COUNTED_WORDS_SQL = f"SELECT * FROM ({NORMALIZED_WORDS_SQL}) WHERE length(word) >= 4"


def title_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per cleaned title."""
    return counts.count_by(_movies(spark, data_dir), "title")


TITLE_TOTALS_SQL = f"SELECT title, count(*) AS n FROM {sql.CATALOG} GROUP BY title"


def genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre report counts directly from the export table."""
    return counts.genre_counts(_movies(spark, data_dir))


def year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year report counts directly from the export table."""
    return counts.year_counts(_movies(spark, data_dir))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word report counts directly from the export table."""
    return counts.word_counts(_movies(spark, data_dir))


def common_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre counts above the default threshold, which filters out rare labels."""
    return counts.filter_counts_above(genre_totals(spark, data_dir))


COMMON_GENRES_SQL = f"SELECT * FROM ({GENRE_REPORT_SQL}) WHERE n > 100"


def years_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year counts with their report line numbers. Years sort lexicographically."""
    return add_row_numbers(
        counts.sort_by_key(year_totals(spark, data_dir), "year"), "line_no"
    )


YEARS_IN_REPORT_ORDER_SQL = f"""
SELECT *, row_number() OVER (ORDER BY year) AS line_no FROM ({YEAR_REPORT_SQL})
"""


def written_title_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the title counts through report files. Titles exercise edge cases in keys."""
    output = output or new_scratch_path(spark, "titles")
    num_files = spark.sparkContext.defaultParallelism
    write_counts(title_totals(spark, data_dir), "title", output, num_files)
    return read_counts(spark, output, "title")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "catalog_lines").drop("provider")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_catalog(_lines(spark, data_dir))
