"""Tests for the corpus pipeline on sample documents with injected defects. The password is fake."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from cinetally.llm.tables import SCHEMAS
from cinetally.sources.scratch import get_scratch_dir
from cinetally.sources.tables import write_table
from tests.helpers import rows_of
from tests.llm.corpus import stored, make_df


def test_each_stage_processes_previous_stage_output(spark, sample_tables, tmp_path):
    benchmark_texts = [text for (text,) in stored(sample_tables, "benchmark", "text")]
    sample_docs = stored(sample_tables, "documents", "text", "lang")
    lines = {
        line for text, lang in sample_docs if lang == "en" for line in text.splitlines()
    }
    prose = [line for line in sorted(lines) if not set(line) & set("0123456789=:|#!")]
    prose = [
        line
        for line in prose
        if not any(line[-20:] in t or t[:20] in line for t in benchmark_texts)
    ]
    clean_docs = {doc_id: " ".join(prose[doc_id::12]) for doc_id in range(12)}
    texts = [
        *clean_docs.items(),
        (0, clean_docs[0]),
        (None, clean_docs[1].upper()),
        (20, None),
        (21, ""),
        (22, "12 34 !?"),
        (23, f"{prose[0]} {benchmark_texts[0]} {' '.join(prose[1:9])}"),
        (24, f"{' '.join(prose[9:15])} password = hunter22"),
    ]
    rows = [
        (doc_id, text, "en" if doc_id != 5 else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = input_df = make_df(spark, SCHEMAS["documents"], rows)

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = write_table(
            stage(spark, docs_df, sample_tables), f"{tmp_path}/{name}"
        )
        ids_by_stage[name] = [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
    assert ids_by_stage["language_id"] == [None, 0, *clean_docs, 23, 24]
    assert ids_by_stage["near_dedup"] == [*clean_docs, 23, 24]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["secret_scan"]
        == [*clean_docs, 24]
    )
    assert set(ids_by_stage["packing"]) == {*clean_docs, 24}
    redacted = dict(
        rows_of(spark.read.parquet(f"{tmp_path}/secret_scan").select("doc_id", "text"))
    )
    assert redacted.pop(24).endswith("password = [REDACTED]") and redacted == clean_docs


def test_main_writes_full_sequences_and_cleans_up_scratch_files(
    spark, sample_tables, tmp_path
):
    corpus_pipeline.main([sample_tables, f"{tmp_path}/sequences"])
    lengths = [
        len(row.ids) // 4
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    ]
    assert max(lengths) == 2048 and sum(lengths) > 0.9 * 2048 * len(lengths) > 100_000
    assert not list(Path(urlparse(get_scratch_dir(spark)).path).glob("*-secret_scan-*"))
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([sample_tables, f"{tmp_path}/sequences"])


def test_empty_tables_yield_no_rows(spark, tmp_path):
    for name in ("documents", "benchmark"):
        make_df(spark, SCHEMAS[name], []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
