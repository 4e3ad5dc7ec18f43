"""Tests for license detection against reference SQL and on synthetic text with reworded notices."""

import random

import pytest

from cinetally.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES
from cinetally.llm.licenses import find_license_spans
from cinetally.llm.queries import LICENSE_PHRASES_SQL, license_findings
from tests.helpers import assert_same_rows, force_shuffle_joins, rows_of
from tests.llm.corpus import (
    assert_columns_match_sql,
    assert_no_python_udfs,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)


def collect_license_spans(spark, texts, templates):
    spans_df = find_license_spans(
        make_docs_df(spark, list(enumerate(texts))), templates
    )
    return rows_of(
        spans_df.select(
            "row_key.doc_id", "label", "start_word", "end_word", "similarity"
        )
    )


def test_license_findings_match_sql_without_python_udfs(
    spark, larger_tables, monkeypatch
):
    result_df = assert_no_python_udfs(
        spark, monkeypatch, lambda: license_findings(spark, larger_tables)
    )
    assert_columns_match_sql(result_df, LICENSE_PHRASES_SQL, larger_tables)
    labels = {row.labels for row in result_df.collect()}
    assert {
        "",
        "apache-2.0",
        "cc-by,cc-by-nc",
        "gpl,gpl-3.0",
        "mit",
        "reserved",
    } <= labels


def test_finds_all_phrase_occurrences_including_adjacent_ones(spark):
    rng = random.Random(7)
    parts = [
        "CC-BY",
        "cc",
        "by",
        "all rights",
        "reserved",
        "General Public",
        "license",
        "ccé by",
    ]
    texts = [" ".join(rng.choices(parts, k=length)) for length in range(60)]
    expected = [
        (doc_id, label, start, start + len(phrase.split()), 1.0)
        for doc_id, words in enumerate(
            text.lower().replace("-", " ").split() for text in texts
        )
        for label, phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start:][: len(phrase.split())] == phrase.split()
    ]
    assert_same_rows(collect_license_spans(spark, texts, BASE_PHRASES), expected)


def test_reworded_notice_yields_one_span_across_alignment_diagonals(spark):
    notice = dict(LICENSE_NOTICES)["bsd"].split()
    reworded = [*notice[:5], "also", "plainly", *notice[5:12], *notice[13:-1], "kept"]
    rng = random.Random(0)
    variants = [
        reworded,
        notice * 2,
        notice[2:],
        notice[:11],
        rng.sample(notice, len(notice)),
    ]
    texts = [
        f"{generate_text(1, 10)} {' '.join(variants[0])} end",
        *map(" ".join, variants[1:]),
    ]
    assert len(notice) == 21
    assert_same_rows(
        collect_license_spans(spark, texts, LICENSE_NOTICES),
        [
            (0, "bsd", 10, 32, 1 - 4 / 21),
            (1, "bsd", 0, 21, 1.0),
            (1, "bsd", 21, 42, 1.0),
            (2, "bsd", 0, 19, 1 - 2 / 21),
        ],
    )


@pytest.mark.parametrize("salted", [False, True])
def test_edge_case_rows_are_scanned_independently(spark, tmp_path, monkeypatch, salted):
    if salted:
        force_shuffle_joins(monkeypatch)
    rows = make_edge_case_rows("All rights reserved")
    make_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = (text or "").split()
        start = words.index("All") if "All" in words else None
        finding = (
            (0, "", "", 0.0) if start is None else (1, "reserved", "reserved", 1.0)
        )
        expected.append((doc_id, len(words), finding[0], start, start, *finding[1:]))
    assert_same_rows(rows_of(license_findings(spark, str(tmp_path))), expected)


def test_empty_documents_or_templates_yield_no_spans(spark):
    assert collect_license_spans(spark, [], BASE_PHRASES) == []
    assert collect_license_spans(spark, ["cc by"], []) == []
