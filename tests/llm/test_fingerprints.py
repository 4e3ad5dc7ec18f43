"""Tests for chunking against a byte-wise gear hash reference, and containment on synthetic text."""

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from cinetally.llm.fingerprints import (
    chunk_fingerprint,
    containment,
    fingerprint_to_hex,
    split_chunks,
)
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import make_docs_df, make_edge_case_rows, generate_text, make_df


def reference_chunks(data, target_size):
    chunks, rolling_hash = [b""], 0
    for byte in (data[i : i + 1] for i in range(len(data))):
        rolling_hash = (2 * rolling_hash + xxhash.xxh32_intdigest(byte)) % 2**32
        chunks[-1] += byte
        size = len(chunks[-1])
        threshold = (
            2**31 // target_size if size <= target_size else 2**33 // target_size
        )
        if size == 4 * target_size or (
            size >= target_size // 4 and rolling_hash < threshold
        ):
            chunks.append(b"")
    return [chunk for chunk in chunks if chunk]


def reference_containment(text, other):
    chunks, other_chunks = (
        set(split_chunks((t or "").encode())) for t in (text, other)
    )
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


@settings(deadline=None, database=None)
@given(st.binary(max_size=300), st.integers(1, 20), st.integers(4, 64))
def test_chunk_boundaries_match_reference(data, repeats, target_size):
    assert list(split_chunks(data * repeats, target_size)) == reference_chunks(
        data * repeats, target_size
    )


def test_shift_or_insertion_changes_few_chunks():
    text = generate_text(1, 1000)
    assert reference_containment(text, f"x{text}") > 0.95
    assert reference_containment(text, f"{text[:3000]} inserted {text[3000:]}") > 0.95
    assert reference_containment(text[1500:4500], text) > 0.9
    assert 0.4 < reference_containment(text, text[1500:4500]) < 0.55
    assert reference_containment(text, generate_text(2, 1000)) == 0


def test_containment_weights_shared_chunks_by_length(spark):
    texts = [
        None,
        "",
        "é🎬",
        "a" * 5000,
        generate_text(1, 300),
        generate_text(1, 200),
        generate_text(1, 60_000),
    ]
    pairs = [(text, other) for text in texts for other in texts]
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = make_df(spark, "no int, a string, b string", rows)
    containment_col = containment(
        chunk_fingerprint(col("a")), chunk_fingerprint(col("b"))
    )
    expected = [(i, reference_containment(*pair)) for i, pair in enumerate(pairs)]
    assert_same_rows(rows_of(pairs_df.select("no", containment_col)), expected)


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    rows = make_edge_case_rows("A short passage.")
    hex_col = fingerprint_to_hex(chunk_fingerprint(col("text")))
    actual = rows_of(
        make_docs_df(spark, rows).select(coalesce("text", lit("")), hex_col)
    )
    assert len(actual) == len(rows)
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))
    assert rows_of(make_docs_df(spark, []).select(hex_col)) == []
