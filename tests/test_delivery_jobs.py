"""Tests for the output and idempotency of the delivery jobs."""

from collections import Counter
from datetime import timedelta

import pytest

from cinetally import parse_catalog, read_lines
from cinetally.analytics.deliveries import propose_repairs, detect_volume_anomalies
from cinetally.cli import main
from cinetally.jobs import deliveries
from tests.helpers import (
    snapshot_folder,
    format_report_text,
    rows_of,
    stored_rows,
    make_table_df,
    read_folder_text,
)
from tests.samples import MALFORMED_LINES, START


@pytest.fixture
def log(awkward_tables):
    return stored_rows(awkward_tables, "incoming_lines")


def is_malformed(line):
    return line is None or line in MALFORMED_LINES


def assert_gated(spark, output_dir, log_rows):
    rejected_files = {row[1] for row in log_rows if is_malformed(row[5])}
    accepted_df = read_lines(spark, f"{output_dir}/accepted")
    assert Counter(value for (value,) in rows_of(accepted_df)) == Counter(
        row[5] for row in set(log_rows) if row[1] not in rejected_files
    )
    assert parse_catalog(accepted_df).count() > 0
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "line_id", "value"
    )
    assert Counter(rows_of(quarantined_df)) == Counter(
        (row[0], row[5]) for row in set(log_rows) if row[1] in rejected_files
    )


def test_malformed_lines_are_quarantined_unchanged(spark, log, tmp_path):
    output_dir = tmp_path / "output"
    result_df = deliveries.report_with_quarantine(
        make_table_df(spark, "incoming_lines", log), str(output_dir)
    )
    counts = rows_of(result_df)
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "line_id", "file_name", "value"
    )
    assert Counter(rows_of(quarantined_df)) == Counter(
        (row[0], row[1], row[5]) for row in set(log) if is_malformed(row[5])
    )
    assert sum(n for report, _, n in counts if report == "lines") == len(set(log))
    for name in ("genres", "years", "words", "lines"):
        expected = {key: n for report, key, n in counts if report == name}
        assert expected and read_folder_text(output_dir / name) == format_report_text(
            expected
        )


def test_gate_is_incremental_and_idempotent(spark, log, tmp_path):
    initial_rows = [row for row in log if row[1] < "3"]
    deliveries.gate_deliveries(
        make_table_df(spark, "incoming_lines", initial_rows), str(tmp_path)
    )
    assert_gated(spark, tmp_path, initial_rows)

    all_lines_df = make_table_df(spark, "incoming_lines", log)
    verdicts = rows_of(deliveries.gate_deliveries(all_lines_df, str(tmp_path)))
    assert_gated(spark, tmp_path, log)
    assert verdicts == rows_of(deliveries.validate_files(all_lines_df))

    snapshot = snapshot_folder(tmp_path)
    assert rows_of(deliveries.gate_deliveries(all_lines_df, str(tmp_path))) == verdicts
    assert snapshot_folder(tmp_path) == snapshot


def test_reports_can_read_accepted_output(spark, awkward_tables, log, tmp_path):
    assert (
        main(["gate", f"{awkward_tables}/incoming_lines.parquet", f"{tmp_path}/gate"])
        == 0
    )
    assert_gated(spark, tmp_path / "gate", log)
    assert main(["years", f"{tmp_path}/gate/accepted", f"{tmp_path}/years"]) == 0


def test_gate_handles_late_arriving_lines_for_validated_files(spark, tmp_path):
    # Synthetic lines; the two without a title are intentionally malformed.
    initial_lines = {
        1: ("clean", "1,A,Drama"),
        2: ("spoilt", "2,B,Drama"),
        3: ("bad", "3"),
    }
    late_lines = {
        4: ("clean", "4,C,Drama"),
        5: ("spoilt", "5"),
        6: ("bad", "6,D,Drama"),
    }
    for lines in (initial_lines, initial_lines | late_lines):
        rows = [
            (line_id, name, None, None, START, line)
            for line_id, (name, line) in lines.items()
        ]
        lines_df = make_table_df(spark, "incoming_lines", rows)
        verdicts_df = deliveries.gate_deliveries(lines_df, str(tmp_path))
    assert rows_of(verdicts_df) == rows_of(deliveries.validate_files(lines_df))
    accepted_df = parse_catalog(read_lines(spark, f"{tmp_path}/accepted"))
    assert rows_of(accepted_df.select("movie_id")) == [(1,), (4,)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rows_of(quarantined_df.select("line_id")) == [(2,), (3,), (5,), (6,)]


@pytest.mark.parametrize("stopped_in", [None, "accepted", "quarantine"])
def test_late_malformed_lines_quarantine_whole_files_exactly_once(
    spark, tmp_path, monkeypatch, stopped_in
):
    # Synthetic lines; each null invalidates a file that earlier runs had accepted.
    lines = [(name, f"{i},Title,Drama") for i, name in enumerate("abcabc")]
    lines += [("a", None), ("c", "7,Title,Drama"), ("b", None)]
    log_rows = [
        (i, name, None, None, START, line) for i, (name, line) in enumerate(lines)
    ]
    for num_delivered in (3, 6, 8, 9):
        delivered_df = make_table_df(spark, "incoming_lines", log_rows[:num_delivered])
        if stopped_in and num_delivered == 8:
            run_until_interrupted(stopped_in, delivered_df, tmp_path, monkeypatch)
        deliveries.gate_deliveries(delivered_df, str(tmp_path))
        assert_gated(spark, tmp_path, log_rows[:num_delivered])


def run_until_interrupted(stopped_in, lines_df, tmp_path, monkeypatch):
    original_write_once = deliveries.write_once

    def interrupt_before_success_marker(spark, path, write):
        original_write_once(spark, path, write)
        if path.startswith(f"{tmp_path}/{stopped_in}/"):
            (tmp_path / path / "_SUCCESS").unlink()
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(deliveries, "write_once", interrupt_before_success_marker)
        deliveries.gate_deliveries(lines_df, str(tmp_path))


@pytest.mark.parametrize(
    "stopped_in", ["received", "verdicts", "accepted", "quarantine"]
)
def test_gate_resumes_interrupted_run(spark, log, tmp_path, monkeypatch, stopped_in):
    lines_df = make_table_df(spark, "incoming_lines", log)
    run_until_interrupted(stopped_in, lines_df, tmp_path, monkeypatch)
    deliveries.gate_deliveries(lines_df, str(tmp_path))
    assert_gated(spark, tmp_path, log)


def test_repairs_fix_corrupted_lines_and_skip_others(spark):
    # One synthetic movie, intentionally corrupted in several ways.
    repair_by_line = {
        ' 7 ,"Harbor, The (1995)",Drama': "id_format",
        '"7.00","Harbor, The (1995)",Drama': "id_format",
        "7;Harbor, The (1995);Drama": "semicolons",
        '7,"Harbor, The (1995),Drama': "unclosed_quote",
        "7,Harbor, The (1995),Drama": "unquoted_comma",
    }
    other_lines = [
        None,
        "7",
        '7,"Harbor, The (1995)",Drama',
        "7.5,A,Drama",
        "7,A (1995), Drama,note",
    ]
    rows = [
        (i, "a.csv", None, None, START, line)
        for i, line in enumerate([*repair_by_line, *other_lines])
    ]
    repairs_df = propose_repairs(make_table_df(spark, "incoming_lines", rows + rows))
    assert sorted(rows_of(repairs_df.select("value", "repair"))) == sorted(
        repair_by_line.items()
    )
    repaired_df = parse_catalog(repairs_df.select("repaired_value").toDF("value"))
    assert rows_of(repaired_df) == [(7, "Harbor, The", "1995", ["Drama"])] * len(
        repair_by_line
    )


def test_detects_volume_surge_and_drop_to_zero(spark):
    baseline = [10, 12] * 8
    lines_per_day = {
        "calm": [*baseline, 13],
        None: [*baseline, 40],
        "silent": baseline,
        "new": [0] * 16 + [90],
    }
    arrivals = [
        (provider, START + timedelta(days=day))
        for provider, counts in lines_per_day.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    rows = [
        (i, "a.csv", provider, None, ts, None)
        for i, (provider, ts) in enumerate(arrivals)
    ]
    last_day = START.date() + timedelta(days=16)
    assert rows_of(
        detect_volume_anomalies(
            make_table_df(spark, "incoming_lines", rows + rows[:50])
        )
    ) == [
        ("silent", last_day, 0, 11.0, "drop"),
        (None, last_day, 40, 11.0, "surge"),
    ]
