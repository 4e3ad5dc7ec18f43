"""Batch jobs that write report directories from catalog files or a stored catalog."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cinetally.functions.lines import parse_movie_id
from cinetally.operators.counts import (
    DEFAULT_THRESHOLD,
    REPORT_KEYS,
    REPORTS,
    genre_counts,
    report_counts,
    word_counts,
    year_counts,
)
from cinetally.operators.ingest import filter_well_formed, parse_catalog, parse_movies
from cinetally.operators.ordering import add_row_numbers
from cinetally.operators.ranking import first_per_group
from cinetally.sources.folders import (
    is_complete,
    pin_setting,
    require_absent,
    write_once,
)
from cinetally.sources.reports import (
    sort_for_report,
    parse_counts,
    read_counts,
    write_counts,
    write_ordered_counts,
)
from cinetally.sources.scratch import checkpoint
from cinetally.sources.text import read_lines


def run_report(
    spark: SparkSession,
    report: str,
    source: str,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    num_files: int = 1,
) -> DataFrame:
    """Write the ``genres``, ``years`` or ``words`` report from catalog files, and return it.

    The job fails if any line is malformed or if ``output`` already exists. ``threshold``
    applies to the word report only.
    """
    count_fns = {
        "genres": genre_counts,
        "years": year_counts,
        "words": partial(word_counts, threshold=threshold),
    }
    if report not in count_fns:
        raise ValueError(
            f"Unknown report {report!r}; expected one of {', '.join(count_fns)}"
        )
    counts = count_fns[report](parse_catalog(read_lines(spark, source)))
    write_counts(counts, REPORT_KEYS[report], output, num_files)
    return read_counts(spark, output, REPORT_KEYS[report])


def export_vocabulary(
    spark: SparkSession, source: str, output: str, num_files: int, threshold: int = 0
) -> DataFrame:
    """Write the word report across ``num_files`` files; return it with each line's ``word_no``."""
    require_absent(spark, output)
    counts = word_counts(parse_catalog(read_lines(spark, source)), threshold=threshold)
    numbered = add_row_numbers(sort_for_report(counts, "word", num_files), "word_no")
    write_ordered_counts(numbered, "word", output)
    return numbered


def get_pending_reports(spark: SparkSession, output: str, threshold: int) -> list[str]:
    """Return the reports not yet complete in ``output``; fail if it used a different threshold."""
    pin_setting(spark, output, "threshold", threshold)
    return [
        report for report in REPORTS if not is_complete(spark, f"{output}/{report}")
    ]


def run_all_reports(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    num_files: int | None = None,
) -> DataFrame:
    """Write all three reports from catalog files to subdirectories of ``output``, and return them.

    To resume an interrupted run, call it again with the same arguments: completed reports are
    skipped, and the rest are computed in a single scan.
    """
    if pending := get_pending_reports(spark, output, threshold):
        counts = report_counts(
            parse_catalog(read_lines(spark, source)), pending, threshold
        )
        write_reports(counts, output, pending, num_files)
    return read_reports(spark, output)


def write_catalog_reports(
    movies: DataFrame,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    num_files: int | None = None,
) -> DataFrame:
    """Write all three reports for a typed catalog to a new directory, and return them."""
    require_absent(movies.sparkSession, output)
    return write_reports(
        report_counts(movies, threshold=threshold), output, num_files=num_files
    )


def write_deduplicated_reports(
    lines: DataFrame,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    num_files: int | None = None,
) -> DataFrame:
    """Deduplicate lines by movie id, then write and return all three reports.

    Keeps the first line per id by ``file_name`` and ``line_no``. Malformed lines are skipped.
    """
    keyed = filter_well_formed(lines).withColumn("id", parse_movie_id(col("value")))
    deduplicated = first_per_group(keyed, ["id"], ["file_name", "line_no"])
    return write_catalog_reports(
        parse_movies(deduplicated), output, threshold, num_files
    )


def write_reports(
    counts: DataFrame,
    output: str,
    reports: Sequence[str] = REPORTS,
    num_files: int | None = None,
) -> DataFrame:
    """Checkpoint ``counts``, write them with :func:`write_stored_reports`, and return them."""
    checkpointed = checkpoint(counts)
    write_stored_reports(checkpointed, output, reports, num_files)
    return checkpointed


def write_stored_reports(
    stored_counts: DataFrame,
    output: str,
    reports: Sequence[str],
    num_files: int | None = None,
) -> None:
    """Write each report in a materialized table to its own subdirectory, skipping completed ones.

    If ``num_files`` is omitted, the number of files and tasks scales with the report's size.
    """
    spark = stored_counts.sparkSession

    def write_report(report: str) -> None:
        report_df = stored_counts.filter(col("report") == report)
        write_fn = partial(write_counts, report_df, "report_key", num_files=num_files)
        write_once(spark, f"{output}/{report}", write_fn)

    # Write concurrently: most reports are small, so sequential jobs would underuse the cluster.
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in reports
        ]
    for future in futures:
        future.result()


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of :func:`write_reports` as ``report``, ``report_key`` and ``n``."""
    report_dfs = [
        spark.read.text(f"{output}/{report}").select(
            lit(report).alias("report"), "value"
        )
        for report in REPORTS
    ]
    return parse_counts(reduce(DataFrame.union, report_dfs), "report_key")
