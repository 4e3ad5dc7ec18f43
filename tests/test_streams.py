"""Check that streaming results are independent of micro-batch boundaries, restarts and replays."""

import random
import time
from datetime import timedelta

import pytest

from cinetally.cli import main
from cinetally.operators.ingest import flatten_genres
from cinetally.plans import catalog, reports, streams
from cinetally.sources.tables import load_table, stream_table
from cinetally.sources.text import stream_lines
from cinetally.streaming.base import STATE_DEFAULTS
from cinetally.streaming.deliveries import (
    CatalogIngest,
    DailyGenreArrivals,
    ThresholdCrossings,
    TrendingWords,
)
from cinetally.streaming.edits import CatalogUpsert, LiveCounts
from cinetally.streaming.reports import CatalogReports
from tests.helpers import (
    assert_matches_sql,
    rows_of,
    measure_shuffle_bytes,
    stored_rows,
)
from tests.samples import MALFORMED_LINES, START, write_rows


def delete_last_commits(output):
    """Delete each query's latest commit file so that its last batch is replayed on restart.

    This simulates a crash after the batch is written but before it is committed.
    """
    for commits_dir in output.glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(make_job, rows, write_batch, output):
    """Process ``rows`` as four micro-batches, with a restart and a replay after the second."""
    write_batch(0, rows[0::4])
    write_batch(1, rows[1::4])
    make_job().run()
    delete_last_commits(output)
    write_batch(2, rows[2::4])
    write_batch(3, rows[3::4])
    return make_job().run()


def run_over_table(spark, tmp_path, data_dir, table, make_job):
    output = tmp_path / "output"
    return run_with_restart(
        lambda: make_job(
            stream_table(spark, str(tmp_path), table, files_per_batch=1), str(output)
        ),
        stored_rows(data_dir, table),
        lambda i, rows: write_rows(
            tmp_path / f"{table}.parquet" / f"{i}.parquet", table, rows
        ),
        output,
    )


def test_ingest_processes_each_line_exactly_once(spark, awkward_tables, tmp_path):
    movies_df = run_over_table(
        spark, tmp_path, awkward_tables, "incoming_lines", CatalogIngest
    )
    assert_matches_sql(
        flatten_genres(movies_df), streams.STREAM_CATALOG_INGEST_SQL, awkward_tables
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/output/quarantine").select(
        "value", "reason"
    )
    assert quarantine_df.count() == len(MALFORMED_LINES) + 1
    assert dict(rows_of(quarantine_df)) == MALFORMED_LINES | {None: "null_line"}
    assert [spark.conf.get(key, None) for key in STATE_DEFAULTS] == [None] * len(
        STATE_DEFAULTS
    )


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        (DailyGenreArrivals, streams.STREAM_DAILY_GENRE_ARRIVALS_SQL),
        (TrendingWords, streams.STREAM_TRENDING_WORDS_SQL),
        (
            lambda lines_df, output: ThresholdCrossings(
                lines_df, output, snapshot_every=2
            ),
            streams.STREAM_WORD_THRESHOLD_CROSSINGS_SQL,
        ),
    ],
    ids=["arrivals", "trending", "crossings"],
)
def test_delivery_aggregations_match_reference_sql(
    spark, awkward_tables, tmp_path, make_job, sql
):
    result_df = run_over_table(
        spark, tmp_path, awkward_tables, "incoming_lines", make_job
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, sql, awkward_tables)


def test_catalog_upsert_handles_late_and_duplicate_changes(
    spark, awkward_tables, tmp_path
):
    movies_df = load_table(spark, awkward_tables, "movies")

    def make_job(changes_df, output):
        return CatalogUpsert(movies_df, changes_df, output, snapshot_every=2)

    result_df = run_over_table(
        spark, tmp_path, awkward_tables, "movie_changes", make_job
    )
    assert_matches_sql(
        flatten_genres(result_df), catalog.CATALOG_UPSERT_SQL, awkward_tables
    )


def test_live_counts_retract_superseded_records(spark, awkward_tables, tmp_path):
    movies_df = load_table(spark, awkward_tables, "movies")

    def make_job(changes_df, output):
        return LiveCounts(movies_df, changes_df, output, snapshot_every=3)

    result_df = run_over_table(
        spark, tmp_path, awkward_tables, "movie_changes", make_job
    )
    assert_matches_sql(result_df, streams.STREAM_LIVE_COUNTS_SQL, awkward_tables)


def test_reports_accumulate_across_landing_files(spark, awkward_tables, tmp_path):
    landing_dir = tmp_path / "landing"
    output = tmp_path / "output"
    landing_dir.mkdir()
    result_df = run_with_restart(
        lambda: CatalogReports(
            stream_lines(spark, str(landing_dir), files_per_batch=1), str(output)
        ),
        [
            *(row[3] for row in stored_rows(awkward_tables, "catalog_lines")),
            *MALFORMED_LINES,
        ],
        lambda i, lines: (landing_dir / f"{i}.csv").write_text(
            "\n".join([*lines, ""]), "utf-8"
        ),
        output,
    )
    assert_matches_sql(result_df, reports.ALL_REPORTS_SQL, awkward_tables)
    quarantined_rows = rows_of(spark.read.parquet(f"{output}/quarantine"))
    assert sorted(quarantined_rows) == sorted(MALFORMED_LINES.items())


def test_job_results_are_readable_before_any_input_arrives(
    spark, awkward_tables, tmp_path
):
    for table in ("incoming_lines", "movie_changes"):
        (tmp_path / f"{table}.parquet").mkdir()
    lines_df = stream_table(spark, str(tmp_path), "incoming_lines")
    for job_cls in (
        CatalogIngest,
        DailyGenreArrivals,
        TrendingWords,
        ThresholdCrossings,
    ):
        assert rows_of(job_cls(lines_df, f"{tmp_path}/{job_cls.__name__}").run()) == []

    movies_df = load_table(spark, awkward_tables, "movies")
    changes_df = stream_table(spark, str(tmp_path), "movie_changes")
    assert (
        CatalogUpsert(movies_df, changes_df, f"{tmp_path}/catalog").run().count()
        == movies_df.count()
    )
    counts = rows_of(LiveCounts(movies_df, changes_df, f"{tmp_path}/counts").run())
    assert sum(n for report, _, n in counts if report == "years") == movies_df.count()


def test_bulk_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    duplicate_rows = [(1, "a.csv", None, None, START, "1,Echo,Drama")] * 30_000
    write_rows(tmp_path / "incoming_lines.parquet", "incoming_lines", duplicate_rows)
    lines_df = stream_table(spark, str(tmp_path), "incoming_lines")
    job = DailyGenreArrivals(lines_df, f"{tmp_path}/output")
    (query,) = job.start()
    query.awaitTermination()
    (dedupe_op,) = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    ]
    assert dedupe_op.customMetrics["numDroppedDuplicateRows"] < 10
    assert rows_of(job.read()) == [(START.date(), "drama", 1, 0)]


def make_trending_words_job(spark, tmp_path, rows):
    write_rows(tmp_path / "incoming_lines.parquet", "incoming_lines", rows)
    return TrendingWords(
        stream_table(spark, str(tmp_path), "incoming_lines"), f"{tmp_path}/output"
    )


def test_trending_words_shuffle_only_the_title_field(spark, tmp_path):
    # Synthetic genres: random text, so compression cannot hide them in the shuffle size.
    genres = [random.Random(seed).randbytes(500).hex() for seed in range(1000)]
    rows = [
        (i, "a.csv", None, START, START, f"1,Echo,{genre}")
        for i, genre in enumerate(genres)
    ]
    job = make_trending_words_job(spark, tmp_path, rows)
    assert measure_shuffle_bytes(spark, job.run) < sum(map(len, genres)) / 10
    assert rows_of(job.read().select("word", "n")) == [("echo", 1000)] * 7


def test_trending_words_skip_duplicates_and_lines_without_event_time_or_words(
    spark, tmp_path
):
    # The malformed lines are synthetic.
    values = [
        '1,"Echo, Echo (1999)",Drama',
        "2,,Drama",
        "3,Up,Drama",
        None,
        *MALFORMED_LINES,
    ]
    rows = [(i, "a.csv", None, START, START, value) for i, value in enumerate(values)]
    null_time_row = (-1, "a.csv", None, None, START, "4,Echo,Drama")
    rankings_df = make_trending_words_job(
        spark, tmp_path, [*rows, *rows, null_time_row]
    ).run()
    window_starts = [START - timedelta(days=days) for days in reversed(range(7))]
    assert sorted(rows_of(rankings_df)) == [
        (start, "echo", 2, 1) for start in window_starts
    ]


def test_trending_words_store_no_zero_count_state_rows(spark, tmp_path):
    event_times = [START + timedelta(days=i) for i in range(7)]
    rows = [
        (i, "a.csv", None, ts, ts, f"1,Word{i},Drama")
        for i, ts in enumerate(event_times)
    ]
    job = make_trending_words_job(spark, tmp_path, rows)
    (query,) = job.start()
    query.awaitTermination()
    (agg_op,) = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName != "dedupe"
    ]
    assert agg_op.numRowsUpdated == 13
    assert set(rows_of(job.read().drop("word_rank"))) == {
        (ts - timedelta(days=days), f"word{i}", 1)
        for i, ts in enumerate(event_times)
        for days in range(7)
    }


def test_running_job_updates_results_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = tmp_path / "output"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("1,A (1999),Drama\n")
    assert main(["watch", str(landing_dir), str(output)]) == 0

    job = CatalogReports(stream_lines(spark, str(landing_dir)), str(output))
    queries = job.start("200 milliseconds")
    try:
        (landing_dir / "_b.csv").write_text("2,B (1999),Drama\n")
        (landing_dir / "_b.csv").rename(landing_dir / "b.csv")
        expected = [("genres", "drama", 2), ("years", "1999", 2)]
        deadline = time.time() + 120
        while rows_of(job.read()) != expected:
            assert time.time() < deadline
    finally:
        for query in queries:
            query.stop()


def test_threshold_crossing_is_emitted_immediately_and_corrected_by_late_data(
    spark, tmp_path
):
    def ingest_line(line_id, title):
        row = (line_id, "a.csv", None, None, START, f"1,{title},Drama")
        write_rows(
            tmp_path / "incoming_lines.parquet" / f"{line_id}", "incoming_lines", [row]
        )
        lines_df = stream_table(spark, str(tmp_path), "incoming_lines")
        crossings_df = ThresholdCrossings(
            lines_df, f"{tmp_path}/output", threshold=2
        ).run()
        return rows_of(crossings_df.select("word", "crossed_line_id", "n"))

    assert ingest_line(20, "Echo Echo") == []
    assert ingest_line(30, "Echo") == [("echo", 30, 3)]
    assert ingest_line(10, "Echo") == [("echo", 20, 4)]
