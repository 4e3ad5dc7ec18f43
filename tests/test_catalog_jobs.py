"""Tests for catalog ingest, export and merging change batches into stored tables."""

from datetime import timedelta

import pytest

from cinetally.cli import main
from cinetally.jobs.catalog import export_catalog
from cinetally.jobs.upkeep import (
    IncrementalCounts,
    StoredCatalog,
    refresh_reports,
    upsert_catalog,
)
from cinetally.operators.changes import apply_changes, preview_changes
from cinetally.sources import batches
from cinetally.sources.buckets import MovieBuckets
from tests.helpers import (
    assert_same_rows,
    list_part_files,
    snapshot_folder,
    reference_counts,
    reference_upsert,
    format_report_text,
    rows_of,
    stored_rows,
    make_table_df,
    read_folder_text,
)
from tests.samples import HEADER, START, write_rows


def make_change(change_id, movie_id, hour, title):
    """Build a change row that sets the title, or deletes the movie if the title is None."""
    changed_at = START + timedelta(hours=hour)
    return (change_id, movie_id, changed_at, START, title is None, title, "0", [])


def test_export_and_ingest_round_trip(spark, tmp_path):
    movies = [
        (1, "Harbor, The", "1995", ["Comedy", "Drama"]),
        (-2, " #1 back\\slash\0 ", "2001", ["", " Noir "]),
        (3, "東京 🎬", "0", ["(no genres listed)"]),
        (3, "", "0", ["Drama"]),
    ]
    write_rows(tmp_path / "movies.parquet", "movies", movies)
    assert main(["export", f"{tmp_path}/movies.parquet", f"{tmp_path}/files"]) == 0
    assert main(["ingest", f"{tmp_path}/files", f"{tmp_path}/table"]) == 0
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp_path}/table")), movies)


def test_every_exported_file_starts_with_header(spark, tmp_path):
    movies_df = make_table_df(
        spark, "movies", [(i, 'Say "Hi"', None, None) for i in range(30)]
    )
    export_catalog(movies_df.repartition(3), f"{tmp_path}/files")
    files = [
        path.read_text().splitlines() for path in list_part_files(tmp_path / "files")
    ]
    assert [lines[0] for lines in files] == [HEADER] * 3
    assert sorted(line for lines in files for line in lines[1:]) == sorted(
        f'{i},"Say ""Hi""",(no genres listed)' for i in range(30)
    )
    with pytest.raises(FileExistsError):
        export_catalog(movies_df, f"{tmp_path}/files")


def test_apply_changes_matches_sequential_upserts(spark, awkward_tables):
    movies, changes = (
        stored_rows(awkward_tables, name) for name in ("movies", "movie_changes")
    )
    merged_df = apply_changes(
        make_table_df(spark, "movies", movies),
        make_table_df(spark, "movie_changes", changes),
    )
    assert_same_rows(rows_of(merged_df), reference_upsert(movies, changes))


def test_preview_changes_reports_every_outcome(spark):
    movies_df = make_table_df(
        spark, "movies", [(i, "Stored", "0", []) for i in (1, 2, 3, 3, 4, 9)]
    )
    titles = {1: "Stored", 2: "New", 3: "Stored", 4: None, 5: None, 6: "New"}
    changes_df = make_table_df(
        spark, "movie_changes", [make_change(i, i, 0, t) for i, t in titles.items()]
    )
    assert rows_of(preview_changes(movies_df, changes_df).drop("change_id")) == [
        (1, "unchanged", 1),
        (2, "updated", 1),
        (3, "updated", 2),
        (4, "deleted", 1),
        (5, "ignored", 0),
        (6, "inserted", 0),
    ]


def test_late_batch_does_not_overwrite_newer_updates_or_deletes(spark, tmp_path):
    movies_df = make_table_df(
        spark, "movies", [(i, "Stored", "0", []) for i in (1, 1, 2, 3, 3)]
    )

    def upsert(batch_id, *changes):
        batch_df = make_table_df(spark, "movie_changes", changes)
        merged_df = upsert_catalog(movies_df, batch_df, str(tmp_path), batch_id)
        return rows_of(merged_df.select("movie_id", "title", "change_id"))

    unchanged_rows = [(3, "Stored", None)] * 2
    on_time_changes = [make_change(10, 1, 5, "New"), make_change(11, 2, 5, None)]
    assert upsert(0, *on_time_changes) == [(1, "New", 10), *unchanged_rows]
    late_changes = [
        make_change(12, 1, 4, "Old"),
        make_change(9, 2, 5, "Revived"),
        make_change(13, 4, 0, "Added"),
    ]
    assert upsert(1, *late_changes) == [
        (1, "New", 10),
        *unchanged_rows,
        (4, "Added", 13),
    ]

    before = snapshot_folder(tmp_path)
    assert upsert(1, *late_changes) == [
        (1, "New", 10),
        *unchanged_rows,
        (4, "Added", 13),
    ]
    assert snapshot_folder(tmp_path) == before


def test_incremental_counts_match_full_recount_after_each_batch(
    spark, awkward_tables, tmp_path
):
    movies, changes = (
        stored_rows(awkward_tables, name) for name in ("movies", "movie_changes")
    )
    movies_df = make_table_df(spark, "movies", movies)

    def refresh(batch_id, batch):
        batch = make_table_df(spark, "movie_changes", batch)
        deltas_df = refresh_reports(
            movies_df, batch, str(tmp_path), batch_id, threshold=20
        )
        return {
            (report, key): (old, new)
            for report, key, old, new, *_ in rows_of(deltas_df)
        }

    old = reference_counts(movies)
    for batch_id, (start, end) in enumerate([(0, 150), (150, len(changes))]):
        new = reference_counts(
            row[:4] for row in reference_upsert(movies, changes[:end])
        )
        deltas = refresh(batch_id, changes[start:end])
        assert deltas == {
            key: (old[key], new[key]) for key in old | new if old[key] != new[key]
        }
        frequent_words = {
            key: n for (report, key), n in new.items() if report == "words" and n > 20
        }
        assert read_folder_text(
            tmp_path / "reports" / f"batch={batch_id}" / "words"
        ) == format_report_text(frequent_words)
        old = new

    before = snapshot_folder(tmp_path)
    assert refresh(1, changes[150:]) == deltas
    assert snapshot_folder(tmp_path) == before
    assert refresh(2, changes) == {}


@pytest.mark.parametrize("command", ["upsert", "refresh"])
def test_rerun_applies_new_changes_and_is_otherwise_a_noop(spark, tmp_path, command):
    movies_path = tmp_path / "movies"
    log_dir = tmp_path / "log"
    output_dir = tmp_path / "output"
    argv = [command, str(movies_path), str(log_dir), str(output_dir)]
    write_rows(movies_path, "movies", [(i, "Stored", "1999", []) for i in (1, 2, 3)])
    for change in (make_change(10, 1, 5, "New"), make_change(11, 2, 5, None)):
        write_rows(log_dir / str(change[0]), "movie_changes", [change])
        assert main(argv) == 0
    if command == "upsert":
        merged_df = StoredCatalog(
            spark.read.parquet(str(movies_path)), str(output_dir)
        ).read()
        assert rows_of(merged_df.select("movie_id", "title")) == [
            (1, "New"),
            (3, "Stored"),
        ]
    else:
        assert (
            read_folder_text(output_dir / "reports" / "batch=1" / "years")
            == "0\t1\n1999\t1\n"
        )

    before = snapshot_folder(output_dir)
    write_rows(log_dir / "outdated", "movie_changes", [make_change(12, 1, 4, "Old")])
    assert main(argv) == 0
    assert snapshot_folder(output_dir) == before


def test_small_batch_reads_only_affected_catalog_bucket(spark, tmp_path):
    rows = [(i, f"Stored Take{i % 7}", "1999", ["Drama"]) for i in range(200)]
    write_rows(tmp_path / "source", "movies", rows)
    movies_df = spark.read.parquet(f"{tmp_path}/source")
    counts = IncrementalCounts(movies_df, f"{tmp_path}/live", rows_per_bucket=20)
    counts.read()

    changes = [make_change(10, 42, 5, "Edited")]
    batch_df = make_table_df(spark, "movie_changes", changes)
    (bucket_file,) = (
        MovieBuckets(movies_df, f"{tmp_path}/live/movies")
        .rows_of(batch_df)
        .inputFiles()
    )
    other_files = [
        path
        for path in tmp_path.glob("live/movies/*/*/part-*")
        if str(path) not in bucket_file
    ]
    assert len(other_files) == 9
    for path in [tmp_path / "source", *other_files]:
        path.write_text("corrupted on purpose, so that reading it fails")
    counts.merge(0, batch_df)
    expected_counts = reference_counts(
        row[:4] for row in reference_upsert(rows, changes)
    )
    assert {
        (report, key): n for report, key, n in rows_of(counts.read())
    } == expected_counts


def test_partially_committed_batch_recovers_after_change_log_grows(spark, tmp_path):
    movies_df = make_table_df(
        spark, "movies", [(i, "Stored", "0", []) for i in (1, 2, 3)]
    )
    changes = [make_change(10, 1, 5, "First"), make_change(11, 2, 5, "Second")]
    counts = IncrementalCounts(movies_df, str(tmp_path), ["words"])
    counts.merge(0, make_table_df(spark, "movie_changes", changes[:1]))
    (max((tmp_path / "counts").iterdir()) / "_SUCCESS").unlink()

    all_changes_df = make_table_df(spark, "movie_changes", changes)
    counts.merge(counts.batch_for(all_changes_df), all_changes_df)
    assert rows_of(counts.read().drop("report")) == [
        ("first", 1),
        ("second", 1),
        ("stored", 1),
    ]


def test_batch_compaction_preserves_catalog_and_counts(
    spark, awkward_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_REWRITE_SHARE", 1000)
    movies, changes = (
        stored_rows(awkward_tables, name) for name in ("movies", "movie_changes")
    )
    movies_df = make_table_df(spark, "movies", movies)
    catalog = StoredCatalog(movies_df, f"{tmp_path}/catalog", snapshot_every=2)
    counts = IncrementalCounts(movies_df, str(tmp_path), snapshot_every=2)
    for batch_id in range(4):
        for target in (catalog, counts):
            target.merge(
                batch_id, make_table_df(spark, "movie_changes", changes[batch_id::4])
            )

    assert {path.parent.name for path in tmp_path.glob("*/*-rollup")} == {
        "catalog",
        "counts",
        "edits",
    }
    expected = reference_upsert(movies, changes)
    assert_same_rows(rows_of(catalog.read()), expected)
    expected_counts = reference_counts(row[:4] for row in expected)
    assert {
        (report, key): n for report, key, n in rows_of(counts.read())
    } == expected_counts
