"""End-to-end jobs for the genre, year and word reports."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs.providers import merge_provider_reports, write_provider_reports
from cinetally.jobs.reports import (
    export_vocabulary,
    get_pending_reports,
    read_reports,
    write_deduplicated_reports,
    write_catalog_reports,
    run_all_reports,
    run_report,
)
from cinetally.operators.counts import DEFAULT_THRESHOLD, word_counts
from cinetally.plans import sql
from cinetally.sources.folders import require_absent
from cinetally.sources.scratch import scratch_files, new_scratch_path
from cinetally.sources.tables import load_table, repartition_if_small
from cinetally.sources.text import write_lines


def genre_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count movies per genre in the export's text files and write the report."""
    output = output or new_scratch_path(spark, "genres")
    require_absent(spark, output)
    with _stage_export_as_text(spark, data_dir) as input_path:
        return run_report(spark, "genres", input_path, output)


GENRE_REPORT_SQL = f"""
SELECT lower(label) AS genre, count(*) AS n
FROM (SELECT unnest(genres) AS label FROM {sql.CATALOG}) GROUP BY 1
"""


def year_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count movies per release year in the export's text files and write the report."""
    output = output or new_scratch_path(spark, "years")
    require_absent(spark, output)
    with _stage_export_as_text(spark, data_dir) as input_path:
        return run_report(spark, "years", input_path, output)


YEAR_REPORT_SQL = f"SELECT year, count(*) AS n FROM {sql.CATALOG} GROUP BY year"


def title_word_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of title words with over 100 occurrences in the export's text files."""
    output = output or new_scratch_path(spark, "words")
    require_absent(spark, output)
    with _stage_export_as_text(spark, data_dir) as input_path:
        return run_report(spark, "words", input_path, output)


_WORD_COUNTS = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({sql.words("title")}) AS word FROM {sql.CATALOG}) GROUP BY word
"""
TITLE_WORD_REPORT_SQL = f"{_WORD_COUNTS} HAVING count(*) > 100"


def title_vocabulary_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export's full title vocabulary, globally sorted and numbered, one file per core."""
    output = output or new_scratch_path(spark, "vocabulary")
    num_files = spark.sparkContext.defaultParallelism
    require_absent(spark, output)
    with _stage_export_as_text(spark, data_dir) as input_path:
        return export_vocabulary(spark, input_path, output, num_files)


TITLE_VOCABULARY_EXPORT_SQL = f"""
SELECT word, n, row_number() OVER (ORDER BY word) AS word_no FROM ({_WORD_COUNTS})
"""


def all_reports_resumable(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all three reports on the export, resuming any earlier run with the same output path."""
    output = output or new_scratch_path(spark, "reports")
    if not get_pending_reports(spark, output, DEFAULT_THRESHOLD):
        return read_reports(spark, output)
    with _stage_export_as_text(spark, data_dir) as input_path:
        return run_all_reports(spark, input_path, output)


ALL_REPORTS_SQL = f"WITH parsed AS {sql.CATALOG} {sql.reports('parsed')}"


def distinct_movie_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all three reports on the export after deduplicating by movie id."""
    output = output or new_scratch_path(spark, "distinct-reports")
    return write_deduplicated_reports(
        load_table(spark, data_dir, "catalog_lines"), output
    )


DISTINCT_MOVIE_REPORTS_SQL = f"""
WITH firsts AS (
    SELECT * FROM {sql.CATALOG}
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name, line_no) = 1)
{sql.reports("firsts")}
"""


def provider_report_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each provider's reports, then merge those files into catalog-wide reports."""
    output = output or new_scratch_path(spark, "provider-reports")
    write_provider_reports(
        load_table(spark, data_dir, "catalog_lines"), f"{output}/providers"
    )
    return merge_provider_reports(spark, f"{output}/providers", f"{output}/merged")


PROVIDER_REPORT_MERGE_SQL = f"""
WITH parsed AS {sql.CATALOG},
per_provider AS (
    SELECT provider, report, report_key, count(*) AS own_n
    FROM {sql.report_entries("parsed")} GROUP BY ALL)
SELECT report, report_key, sum(own_n)::BIGINT AS n, count(*) AS provider_count,
       max(own_n) AS largest_n
FROM per_provider GROUP BY report, report_key HAVING report <> 'words' OR n > 100
"""


def stored_catalog_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all three reports on the typed master catalog, which unlike parsed lines allows nulls."""
    output = output or new_scratch_path(spark, "stored-reports")
    return write_catalog_reports(load_table(spark, data_dir, "movies"), output)


STORED_CATALOG_REPORTS_SQL = sql.reports("movies")


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word report over long documents instead of titles."""
    return word_counts(
        repartition_if_small(load_table(spark, data_dir, "documents")), column="text"
    )


DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({sql.words("text")}) AS word FROM documents)
GROUP BY word HAVING count(*) > 100
"""


def _stage_export_as_text(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[str]:
    """Return a context manager that stages the archived export's raw lines as temporary files."""
    export_lines = load_table(spark, data_dir, "catalog_lines")
    return scratch_files(spark, "export", partial(write_lines, export_lines))
