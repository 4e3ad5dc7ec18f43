"""Tests for the batch jobs that build report files from catalog files, and for their CLI.

All catalog and report lines here, including the corrupted ones, are synthetic test data.
"""

import gzip
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import cinetally
from cinetally import read_counts, read_lines, run_all_reports, run_report, write_counts
from cinetally.cli import main
from cinetally.jobs import reports
from cinetally.jobs.providers import merge_provider_reports, write_provider_reports
from tests.helpers import (
    list_part_files,
    snapshot_folder,
    format_report_text,
    rows_of,
    settings,
    make_table_df,
    read_folder_text,
)
from tests.samples import HEADER, MOVIE_LINES

EXPECTED_GENRE_REPORT = (
    '\t3\n drama\t1\n the (1995)\t1\n"comedy\t1\n(no genres listed)\t1\n'
    'adventure\t1\ncomedy\t4\ndrama\t19\ndrama"\t1\nsci-fi\t1\n'
)
EXPECTED_YEAR_REPORT = (
    "-123\t1\n0\t8\n1995\t2\n1999\t2\n2000\t1\n2001\t11\n2013\t1\n999\t1\n"
)
EXPECTED_WORD_REPORT_ABOVE_ONE = "echo\t2\nharbor\t4\npaper\t2\nsaga\t2\n"


@pytest.fixture
def source(tmp_path):
    """Write the sample lines to two CSV files, alongside hidden files that must be ignored.

    The two files differ in line endings, BOM and header position.
    """
    lines = list(MOVIE_LINES)
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    (source_dir / "a.csv").write_bytes(
        "\r\n".join([HEADER, *lines[:10], ""]).encode("utf-8-sig")
    )
    (source_dir / "b.csv").write_bytes(
        "\n".join([*lines[10:20], HEADER, *lines[20:]]).encode()
    )
    for hidden_name in ("_skip", "_skip=me", ".skip"):
        (source_dir / hidden_name).write_text("junk")
    return source_dir


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["genres"], EXPECTED_GENRE_REPORT),
        (["years"], EXPECTED_YEAR_REPORT),
        (["words", "1"], EXPECTED_WORD_REPORT_ABOVE_ONE),
        (["words", "2"], "harbor\t4\n"),
        (["words"], ""),
    ],
)
def test_report_is_written_as_single_sorted_file(
    spark, source, output, command, expected
):
    assert main([command[0], str(source), str(output), *command[1:]]) == 0
    assert read_folder_text(output) == expected
    assert len(list_part_files(output)) == 1
    assert (output / "_SUCCESS").exists()


def test_read_lines_supports_file_glob_and_gzip_sources(spark, source):
    assert read_lines(spark, f"{source}/a.csv").count() == 11
    assert read_lines(spark, f"{source}/*").count() == 29
    (source / "c.csv.gz").write_bytes(gzip.compress(b"1,Caf\xe9 (1999),Drama\n"))
    assert rows_of(read_lines(spark, f"{source}/*.gz")) == [("1,Caf� (1999),Drama",)]


def test_read_lines_recurses_into_non_hidden_subfolders(spark, source):
    for name in ("2025", "value=1", "_temporary"):
        (source / name).mkdir()
        (source / name / "more.csv").write_text("1,A,Drama\n")
    assert read_lines(spark, str(source)).count() == 29 + 2


def test_header_only_input_produces_empty_report(spark, tmp_path, output):
    (tmp_path / "empty.csv").write_text(f"{HEADER}\n{HEADER}\n")
    assert (
        rows_of(run_report(spark, "genres", f"{tmp_path}/empty.csv", str(output))) == []
    )
    assert (output / "_SUCCESS").exists()


@pytest.mark.parametrize("command", ["genres", "years", "words", "reports", "ingest"])
def test_invalid_id_fails_job_without_success_marker(
    spark, source, output, capsys, command
):
    (source / "c.csv").write_text("x1,Title (1999),Drama\n")
    assert main([command, str(source), str(output)]) == 1
    assert "(bad_id): x1,Title (1999),Drama" in capsys.readouterr().err
    assert list(output.rglob("_SUCCESS")) == []


@pytest.mark.parametrize("command", ["genres", "years", "words", "ingest"])
def test_existing_output_fails_job_and_is_not_modified(spark, source, output, command):
    output.mkdir()
    (output / "keep.txt").write_text("mine")
    original_snapshot = snapshot_folder(output)
    assert main([command, str(source), str(output)]) == 1
    assert snapshot_folder(output) == original_snapshot


def test_missing_source_fails_job(spark, tmp_path, output):
    assert main(["genres", f"{tmp_path}/nowhere", str(output)]) == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["genres", "in"],
        ["genres", "in", "out", "5"],
        ["words", "in", "out", "many"],
        ["words", "in", "out", "5", "6"],
        ["words", "in", "out", "--files", "0"],
        ["query", "no_such_query", "tables"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_package_runs_as_main_module(source, output):
    command = [sys.executable, "-m", "cinetally", "years", str(source), str(output)]
    project_root = Path(cinetally.__file__).parents[1]
    subprocess.run(
        command, cwd=project_root, check=True, capture_output=True, timeout=300
    )
    assert read_folder_text(output) == EXPECTED_YEAR_REPORT


def test_named_queries_can_be_listed_and_saved(spark, sample_tables, output, capsys):
    assert main(["list"]) == 0
    assert "remake_gaps: Titles that return" in capsys.readouterr().out
    assert main(["query", "year_totals", sample_tables, "--save", str(output)]) == 0
    assert spark.read.parquet(str(output)).columns == ["year", "n"]
    assert main(["query", "year_totals", sample_tables, "--output", str(output)]) == 1


@pytest.mark.parametrize("num_files", [1, 4])
def test_vocabulary_indices_match_line_numbers_across_files(
    spark, source, output, num_files
):
    vocabulary = rows_of(
        reports.export_vocabulary(spark, str(source), str(output), num_files)
    )
    assert len(list_part_files(output)) == num_files
    assert read_folder_text(output) == format_report_text(
        {word: n for word, n, _ in vocabulary}
    )
    lines_by_number = dict(enumerate(read_folder_text(output).splitlines(), start=1))
    assert {
        word_no: f"{word}\t{n}" for word, n, word_no in vocabulary
    } == lines_by_number


def test_restart_skips_completed_reports_and_reruns_the_rest(
    spark, source, output, monkeypatch
):
    def write_and_interrupt_year_report(counts, key, path, num_files):
        write_counts(counts, key, path, num_files)
        if path.endswith("years"):
            Path(path, "_SUCCESS").unlink()
            Path(path, "part-99999.txt").write_text("half a li")
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(reports, "write_counts", write_and_interrupt_year_report)
        run_all_reports(spark, str(source), str(output), threshold=1)
    genres_snapshot = snapshot_folder(output / "genres")

    resumed_rows = rows_of(
        run_all_reports(spark, str(source), str(output), threshold=1)
    )
    assert snapshot_folder(output / "genres") == genres_snapshot
    assert [
        read_folder_text(output / name) for name in ("genres", "years", "words")
    ] == [
        EXPECTED_GENRE_REPORT,
        EXPECTED_YEAR_REPORT,
        EXPECTED_WORD_REPORT_ABOVE_ONE,
    ]

    completed_snapshot = snapshot_folder(output)
    assert (
        rows_of(run_all_reports(spark, "/no/longer/there", str(output), threshold=1))
        == resumed_rows
    )
    with pytest.raises(ValueError, match="begun with the threshold 1, not 2"):
        run_all_reports(spark, str(source), str(output), threshold=2)
    assert snapshot_folder(output) == completed_snapshot


def test_large_word_report_is_written_in_multiple_partitions(spark, output):
    movies_df = make_table_df(
        spark, "movies", [(i, f"word{i}", "1999", []) for i in range(5000)]
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    with settings(spark, small_partition_conf):
        reports.write_catalog_reports(movies_df, str(output), threshold=0)
    assert len(list_part_files(output / "words")) > 2
    assert len(list_part_files(output / "years")) == 1
    assert read_folder_text(output / "words") == format_report_text(
        {f"word{i}": 1 for i in range(5000)}
    )


def test_keys_equal_after_escaping_are_merged_and_sorted_in_byte_order(spark, output):
    counts = [("a\nb", 1), ("a\\nb", 2), ("aZ", 4)]
    write_counts(
        spark.createDataFrame(counts, "key string, n bigint"), "key", str(output)
    )
    assert read_folder_text(output) == "aZ\t4\na\\nb\t3\n"


@pytest.mark.parametrize("num_files", [1, 3])
def test_bom_in_key_is_preserved_at_start_of_file(spark, output, num_files):
    counts = {"\ufeffa": 1, "\ufeffb": 2, "\ufeff\ufeffa": 3}
    counts_df = spark.createDataFrame(list(counts.items()), "key string, n bigint")
    write_counts(counts_df, "key", str(output), num_files)
    assert dict(rows_of(read_counts(spark, str(output), "key"))) == counts


def test_merge_treats_bom_prefixed_keys_as_distinct(spark, tmp_path, output):
    provider_genres = [
        ("a", "\ufeffx"),
        ("b", "x|\ufeffx|\ufeff\ufeffx"),
        ("c", "\ufeff\ufeffx"),
    ]
    rows = [
        ("a.csv", i, provider, f"1,It,{genres}")
        for i, (provider, genres) in enumerate(provider_genres)
    ]
    write_provider_reports(
        make_table_df(spark, "catalog_lines", rows), f"{tmp_path}/each"
    )
    merged_df = merge_provider_reports(spark, f"{tmp_path}/each", str(output))
    counts = dict(
        rows_of(merged_df.filter("report = 'genres'").select("report_key", "n"))
    )
    assert counts == {"x": 1, "\ufeffx": 2, "\ufeff\ufeffx": 2}


def test_edge_case_keys_round_trip_through_report_files(spark, output):
    counts = {
        "": 1,
        "\t": 2,
        "a\t7": 3,
        ' "quoted" ': 4,
        "￮": 5,
        "🎬": 2**40,
        "back\\n": 6,
    }
    counts_df = spark.createDataFrame(list(counts.items()), "key string, n bigint")
    write_counts(counts_df, "key", str(output))
    assert read_folder_text(output) == format_report_text(counts)
    assert dict(rows_of(read_counts(spark, str(output), "key"))) == counts


def test_line_breaks_in_stored_keys_are_escaped(spark, output):
    movies_df = make_table_df(
        spark, "movies", [(1, None, None, ["Two\r\nLines", None])]
    )
    counts_df = reports.write_catalog_reports(movies_df, str(output))
    assert rows_of(counts_df) == [("genres", "two\r\nlines", 1), ("years", "0", 1)]
    assert read_folder_text(output / "genres") == "two\\r\\nlines\t1\n"
    with pytest.raises(FileExistsError):
        reports.write_catalog_reports(movies_df, str(output))


def test_merged_provider_reports_match_catalog_reports(spark, tmp_path, output):
    providers = [None, "unknown", "a/b"]
    rows = [("a.csv", i, providers[i % 3], line) for i, line in enumerate(MOVIE_LINES)]
    write_provider_reports(
        make_table_df(spark, "catalog_lines", rows), f"{tmp_path}/each"
    )
    partition_dirs = list((tmp_path / "each").glob("provider=*/report=*"))
    assert len(partition_dirs) == 9
    for partition_dir in partition_dirs:
        keys = [
            line.rpartition("\t")[0]
            for line in read_folder_text(partition_dir).splitlines()
        ]
        assert keys == sorted(keys)

    merge_provider_reports(spark, f"{tmp_path}/each", str(output), threshold=1)
    assert read_folder_text(output / "genres") == EXPECTED_GENRE_REPORT
    assert read_folder_text(output / "words") == EXPECTED_WORD_REPORT_ABOVE_ONE


@pytest.mark.parametrize(
    "line", ["12", "drama\t", "drama\tmany", "drama\t1.5", "drama\t 1", ""]
)
def test_merge_fails_on_report_line_without_integer_count(
    spark, tmp_path, output, line
):
    partition_dir = tmp_path / "each" / "provider=acme" / "report=genres"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.txt").write_text(f"comedy\t3\n{line}\n")
    with pytest.raises(PySparkException, match="without an integer count"):
        merge_provider_reports(spark, f"{tmp_path}/each", str(output))
