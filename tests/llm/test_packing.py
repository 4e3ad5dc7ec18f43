"""Tests for tokenization and packing, using reference implementations and round trips."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from cinetally.llm import tokens
from cinetally.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from cinetally.llm.queries import packed_pieces
from cinetally.llm.tokens import TextEncoder, default_tokenizer_path, pack_token_ids
from tests.helpers import rows_of
from tests.llm.corpus import make_docs_df, make_edge_case_rows, stored

FRAGMENTS = [*" \n\t\xa0\x1c .'sé1東🎬́\U000323b0", "  ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return TextEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_word_caching_preserves_token_ids(plain_ids, encode, texts):
    assert list(encode(pa.array(texts, pa.string()))) == [
        pack_token_ids(plain_ids(t)) for t in texts
    ]


def test_pretokenization_matches_tokenizer_across_unicode(plain_ids, encode):
    characters = map(
        chr, [*range(0x3100), *range(0x3100, 0xD800, 7), *range(0xE000, 0x33000, 7)]
    )
    texts = [f"a{c}'s {c} {c}{c}1  {c}\n\n{c}." for c in characters]
    assert list(encode(pa.array(texts))) == [
        pack_token_ids(plain_ids(text)) for text in texts
    ]


def test_bpe_merges_match_tokenizer_for_unseen_words_of_any_length(plain_ids, encode):
    rng = random.Random(3)
    alphabets = ["a", "ab", "=-", "01", "etaoinshr", "éèßen", "東京の"]
    texts = [
        " ".join("".join(rng.choices(a, k=n)) for a in alphabets * 3)
        for n in range(1, 130)
    ]
    assert list(encode(pa.array(texts))) == [
        pack_token_ids(plain_ids(text)) for text in texts
    ]


def test_frequent_word_stays_cached_when_rare_words_overflow_cache(
    plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 20)
    encode = TextEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))
    merge_counts = Counter()
    word_ids = encode._word_ids
    monkeypatch.setattr(
        encode, "_word_ids", lambda w: merge_counts.update(w.to_pylist()) or word_ids(w)
    )
    for batch in range(5):
        text = "".join(f" harbor {50 * batch + i}" for i in range(50))
        assert list(encode(pa.array([text]))) == [pack_token_ids(plain_ids(text))]
    assert merge_counts[b" harbor"] == 1


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(default_tokenizer_path()).with_name("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode("A  Harbor's", add_special_tokens=False)
        .ids
    )
    encode = TextEncoder(path.read_text(encoding="utf-8"))
    assert list(encode(pa.array(["A  Harbor's"]))) == [pack_token_ids(expected)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_packer_matches_linear_scan_of_open_bins(sizes, max_open):
    packer = BestFitPacker(20, max_open)
    free_space = {}
    next_bin = 0
    for size in sizes:
        fullest_first = sorted(reversed(free_space), key=free_space.get)
        best_bin = next(
            (bin_id for bin_id in fullest_first if free_space[bin_id] >= size), next_bin
        )
        if best_bin == next_bin:
            if size < 20 and len(free_space) == max_open:
                del free_space[fullest_first[0]]
            free_space[best_bin], next_bin = 20, next_bin + 1
        assert packer.place(size) == (best_bin, 20 - free_space[best_bin])
        if remaining := free_space.pop(best_bin) - size:
            free_space[best_bin] = remaining


def test_sample_documents_are_packed_densely_without_gaps(
    spark, larger_tables, plain_ids
):
    texts = stored(larger_tables, "documents", "doc_id", "text")
    token_ids = {doc_id: [*plain_ids(text), 0] for doc_id, text in texts}
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for row in packed_pieces(spark, larger_tables).collect():
        assert row.ids_crc32 == zlib.crc32(
            pack_token_ids(token_ids[row.doc_id][row.start :][: row.length])
        )
        pieces[row.doc_id].append((row.piece, row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id in token_ids:
        indices, starts, lengths = zip(*sorted(pieces[doc_id]), strict=True)
        assert indices == tuple(range(len(indices))) and set(lengths[1:]) <= {2048}
        assert (*starts, len(token_ids[doc_id])) == (0, *accumulate(lengths))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert len(sequences) <= 1.005 * math.ceil(sum(map(len, token_ids.values())) / 2048)


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, plain_ids):
    rows = make_edge_case_rows("A short passage.")
    docs_df = make_docs_df(spark, rows)
    packed_df = pack_documents(
        docs_df, sequence_tokens=64, end_id=7, open_bins=2, docs_per_shard=3
    )
    repacked_df = pack_documents(docs_df.repartition(3), None, 64, 7, 2, 3)
    pieces = rows_of(packed_df)
    assert pieces == rows_of(repacked_df)

    sequences = {
        sequence_id: ids
        for sequence_id, ids, _ in rows_of(assemble_sequences(packed_df))
    }
    actual = Counter(
        (doc_id, start + i, sequences[sequence_id][4 * (offset + i) :][:4])
        for doc_id, _, start, length, _, sequence_id, offset in pieces
        for i in range(length)
    )
    assert actual == Counter(
        (doc_id, position, pack_token_ids([token]))
        for doc_id, text in rows
        for position, token in enumerate([*plain_ids(text), 7])
    )
    assert max(map(len, sequences.values())) == 4 * 64


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = spark.range(4000, numPartitions=16).selectExpr(
        "bigint(null) AS doc_id", "'Hi' AS text"
    )
    packed_df = pack_documents(docs_df, docs_per_shard=100)
    partition_sizes = [
        n for _, n in rows_of(packed_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2000


def test_empty_table_yields_no_sequences(spark):
    assert rows_of(assemble_sequences(pack_documents(make_docs_df(spark, [])))) == []
