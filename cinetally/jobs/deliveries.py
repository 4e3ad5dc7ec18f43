"""Jobs for unvalidated deliveries, where a malformed line must not fail the job.

A delivery log has one row per received line. It can contain exact duplicates with the same
``line_id``, which are counted once.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    when,
)

from cinetally.functions.lines import is_movie, classify_line
from cinetally.jobs.reports import write_stored_reports
from cinetally.operators.counts import DEFAULT_THRESHOLD, REPORTS, report_counts, sum_by
from cinetally.operators.ingest import (
    filter_malformed,
    filter_well_formed,
    parse_movies,
)
from cinetally.operators.joins import lookup_join
from cinetally.sources.folders import (
    list_complete_subfolders,
    is_complete,
    require_absent,
    archive_folder,
    write_once,
)
from cinetally.sources.scratch import checkpoint
from cinetally.sources.text import write_lines

LINE_COLUMNS = ("line_id", "file_name", "provider", "value")

_GATE_SCHEMAS = {
    "received": "line_id bigint, file_name string, provider string, value string",
    "verdicts": (
        "file_name string, line_count bigint, header_count bigint, movie_count bigint, "
        "malformed_count bigint, first_bad_line_id bigint, accepted boolean"
    ),
}


def parse_delivered_movies(deliveries: DataFrame, *keep: str) -> DataFrame:
    """Deduplicate and parse well-formed lines, retaining ``line_id`` and the ``keep`` columns."""
    return parse_movies(
        filter_well_formed(deliveries).select("line_id", *keep, "value").distinct()
    )


def find_malformed_lines(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated lines that would fail the strict reports, each with a ``reason``."""
    return filter_malformed(deliveries.select(*LINE_COLUMNS)).distinct()


def report_with_quarantine(
    deliveries: DataFrame,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
    num_files: int | None = None,
) -> DataFrame:
    """Write the three reports from well-formed lines and send malformed lines to ``quarantine``.

    A fourth report, ``lines``, counts every line as ``accepted``, ``header`` or ``malformed``.
    Returns all four reports.
    """
    require_absent(deliveries.sparkSession, output)
    line = col("value")
    non_movie_lines = checkpoint(
        deliveries.select(*LINE_COLUMNS).filter(~is_movie(line)).distinct()
    )
    filter_malformed(non_movie_lines).write.parquet(f"{output}/quarantine")
    counts = checkpoint(
        report_counts(parse_delivered_movies(deliveries), threshold=threshold)
    )

    # Every accepted line has exactly one year, so the year report already counts them.
    accepted_counts = counts.filter(col("report") == "years").select(
        lit("accepted"), "n"
    )
    line_counts = accepted_counts.union(
        non_movie_lines.select(classify_line(line), lit(1))
    ).toDF("report_key", "n")
    reports = counts.unionByName(
        sum_by(line_counts, "report_key").withColumn("report", lit("lines"))
    )
    write_stored_reports(reports, output, [*REPORTS, "lines"], num_files)
    return reports


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Count each file's lines by type and mark it ``accepted`` if none are malformed."""
    return _compute_file_verdicts(deliveries.select(*LINE_COLUMNS).distinct())


def gate_deliveries(deliveries: DataFrame, output: str) -> DataFrame:
    """Accept or reject each delivered file as a whole, and return the verdicts for all files so far.

    Accepted files are written to ``accepted`` as text that the strict reports can read, and
    rejected files to the ``quarantine`` table. Each run first stages its new lines in ``received``
    and then processes only the staged data. Reruns are therefore idempotent: they resume an
    interrupted run, pick up new arrivals and never write a line twice.

    Late-arriving lines are validated together with the earlier lines of their file. If the file is
    then rejected, its earlier lines are also quarantined, and the folders that contained them are
    republished without them. The old folders are archived under names that readers ignore.
    """
    spark = deliveries.sparkSession
    runs = list_complete_subfolders(spark, f"{output}/received")
    new_lines = deliveries.select(*LINE_COLUMNS).distinct()
    if runs:
        existing_lines = _read_runs(spark, output, "received", runs)
        new_lines = checkpoint(new_lines.join(existing_lines, "line_id", "left_anti"))
    if not runs or not new_lines.isEmpty():
        runs.append(f"run={len(runs):06d}")
        write_once(spark, f"{output}/received/{runs[-1]}", new_lines.write.parquet)
    for run_count, run in enumerate(runs, start=1):
        if not is_complete(spark, f"{output}/quarantine/{run}"):
            _process_latest_run(spark, output, runs[:run_count])
    return _merge_run_verdicts(spark, output, runs)


def _process_latest_run(spark: SparkSession, output: str, runs: list[str]) -> None:
    """Validate and write the latest run. The quarantine is written last and marks it complete."""
    run = runs[-1]
    lines = _read_runs(spark, output, "received", [run])
    write_once(
        spark, f"{output}/verdicts/{run}", _compute_file_verdicts(lines).write.parquet
    )
    verdicts = _merge_run_verdicts(spark, output, runs).select(
        "file_name", "line_count", "accepted"
    )
    lines_with_verdicts = lookup_join(lines, verdicts, ["file_name"], "line_count")
    rejected_lines = lines_with_verdicts.filter(~col("accepted")).select(*LINE_COLUMNS)
    if previous_runs := runs[:-1]:
        previously_accepted = _merge_run_verdicts(spark, output, previous_runs).filter(
            "accepted"
        )
        retracted_files = previously_accepted.join(
            verdicts.filter("accepted"), "file_name", "left_anti"
        )
        retracted_files = checkpoint(retracted_files.select("file_name", "line_count"))
        for affected_run in _find_runs_with_files(
            spark, output, previous_runs, retracted_files
        ):
            run_lines = _read_runs(spark, output, "received", [affected_run])
            accepted_lines = lookup_join(
                run_lines, verdicts, ["file_name"], "line_count"
            ).filter("accepted")
            _overwrite_accepted_lines(
                accepted_lines,
                f"{output}/accepted",
                affected_run,
                revision=len(previous_runs),
            )
            retracted_lines = lookup_join(
                run_lines, retracted_files, ["file_name"], how="left_semi"
            )
            rejected_lines = rejected_lines.unionByName(retracted_lines)
    write_once(
        spark,
        f"{output}/accepted/{run}",
        partial(write_lines, lines_with_verdicts.filter("accepted")),
    )
    write_once(spark, f"{output}/quarantine/{run}", rejected_lines.write.parquet)


def _find_runs_with_files(
    spark: SparkSession, output: str, runs: list[str], files: DataFrame
) -> list[str]:
    """Return the runs that received lines from ``files``, reading only their verdicts."""
    run_number = regexp_extract("_metadata.file_path", r"(\d+)/[^/]+$", 1).alias(
        "number"
    )
    file_runs = _read_runs(spark, output, "verdicts", runs).select(
        "file_name", run_number
    )
    matching_runs = (
        file_runs.join(files, "file_name", "left_semi")
        .select("number")
        .distinct()
        .collect()
    )
    return sorted(f"run={row.number}" for row in matching_runs)


def _overwrite_accepted_lines(
    lines: DataFrame, folder: str, run: str, revision: int
) -> None:
    """Replace a run's accepted lines, archiving the old ones first so readers see no duplicates."""
    spark = lines.sparkSession
    revision_name = f"{run}-revision{revision}"
    for subfolder in list_complete_subfolders(spark, folder):
        if subfolder.partition("-")[0] == run and subfolder != revision_name:
            archive_folder(spark, f"{folder}/{subfolder}", "withdrawn")
    write_once(spark, f"{folder}/{revision_name}", partial(write_lines, lines))


def _compute_file_verdicts(distinct_lines: DataFrame) -> DataFrame:
    kind = col("kind")
    return (
        distinct_lines.withColumn("kind", classify_line(col("value")))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(kind == "header").alias("header_count"),
            count_if(kind == "accepted").alias("movie_count"),
            count_if(kind == "malformed").alias("malformed_count"),
            F.min(when(kind == "malformed", col("line_id"))).alias("first_bad_line_id"),
        )
        .withColumn("accepted", col("malformed_count") == 0)
    )


def _merge_run_verdicts(spark: SparkSession, output: str, runs: list[str]) -> DataFrame:
    """Aggregate the per-run verdicts into one verdict per file."""
    verdicts = _read_runs(spark, output, "verdicts", runs)
    if len(runs) == 1:
        return verdicts
    return verdicts.groupBy("file_name").agg(
        *[
            F.sum(name).alias(name)
            for name in verdicts.columns
            if name.endswith("_count")
        ],
        F.min("first_bad_line_id").alias("first_bad_line_id"),
        bool_and("accepted").alias("accepted"),
    )


def _read_runs(
    spark: SparkSession, output: str, table: str, runs: list[str]
) -> DataFrame:
    paths = [f"{output}/{table}/{run}" for run in runs]
    return spark.read.schema(_GATE_SCHEMAS[table]).parquet(*paths)
