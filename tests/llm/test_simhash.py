"""Tests for SimHash, bit-sliced comparison and near-duplicate grouping against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cinetally.llm.hamming import find_close_pairs, build_key_masks, find_spanning_edges
from cinetally.llm.queries import near_duplicates
from cinetally.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.helpers import assert_same_rows, force_shuffle_joins, rows_of
from tests.llm.corpus import (
    assert_rows_unchanged,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    stored,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    votes = zip(*bits, strict=True)
    return sum(
        (2 * vote.count("1") > len(bits)) << 63 - i for i, vote in enumerate(votes)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def generate_similar_fingerprints(count):
    """Generate distinct fingerprints by repeatedly flipping a few bits of an earlier one."""
    rng, values = random.Random(count), [0, 2**64 - 1]
    while len(values) < count:
        flips = rng.sample(range(64), rng.randrange(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flips))
    return list(dict.fromkeys(values))


@pytest.mark.parametrize(
    "text", ["", " ", "One", "É b", "a\vb\xa0c\x1cd e F", "a b c d", "x " * 9]
)
def test_simhash_matches_reference_for_short_texts_and_ties(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    values = generate_similar_fingerprints(400)[:329] + [5, 5]
    bucket_ends = [1, 64, 128, 135, 331]
    ends = np.repeat(bucket_ends, np.diff([0, *bucket_ends]))
    batches = find_close_pairs(np.array(values, np.uint64), ends, radius)
    assert [pair for batch in batches for pair in zip(*batch, strict=True)] == [
        (i, j)
        for i, j in combinations(range(331), 2)
        if j < ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "masks"), [(0, 4), (10**8, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_key_unchanged(count, masks):
    key_masks = build_key_masks(3, count)
    assert len(key_masks) == masks
    for bits in combinations(range(64), 3):
        flipped = sum(1 << bit for bit in bits)
        assert any(mask & flipped == 0 for mask in key_masks)


@pytest.mark.parametrize("max_bucket", [16, 4096])
def test_splitting_oversized_buckets_preserves_components(spark, max_bucket):
    # Near-duplicates of one text differ in the same few bits, so they skew many bucket keys.
    values = list({*generate_similar_fingerprints(700), *(i << 7 for i in range(64))})
    signed_rows = [
        (value,) for value in np.array(values, np.uint64).view(np.int64).tolist()
    ]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint bigint")
    edges = rows_of(find_spanning_edges(fingerprints_df, 3, max_bucket))
    close_pairs = [
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3
    ]
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert reference_components(values, unsigned_edges) == reference_components(
        values, close_pairs
    )


def test_groups_sample_documents_with_edited_copies(spark, sample_tables, tmp_path):
    rows = stored(sample_tables, "documents", "doc_id", "text")
    rows += [(1000 + doc_id, f"{text} postscript") for doc_id, text in rows]
    make_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    close_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    assert sum(hashes[a] != hashes[b] for a, b in close_pairs) > 50
    components = reference_components(hashes, close_pairs)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in hashes.items()
    ]
    assert_same_rows(rows_of(near_duplicates(spark, str(tmp_path))), expected)


@pytest.mark.parametrize("salted", [False, True])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, salted):
    if salted:
        force_shuffle_joins(monkeypatch)
    edge_cases = make_edge_case_rows("A short passage.")
    duplicates = [
        (doc_id, generate_text("copied", 80)) for doc_id in [None, *range(60)]
    ]
    docs_df = make_docs_df(spark, edge_cases + duplicates)
    expected = [edge_cases[0], *edge_cases[4:9], edge_cases[10], duplicates[1]]
    assert_rows_unchanged(drop_near_duplicates(docs_df), docs_df, expected)


def test_texts_without_words_form_one_group(spark):
    rows = [(None, None), (7, ""), (5, "\n"), (None, "alone with no id")]
    groups_df = group_near_duplicates(make_docs_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(rows_of(groups_df), [(None, 5), (7, 5), (5, 5), (None, None)])
    assert rows_of(drop_near_duplicates(make_docs_df(spark, []))) == []
