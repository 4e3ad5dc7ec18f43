"""Test benchmark leak detection against brute-force references. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from cinetally.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
    hamming_join,
)
from cinetally.llm.queries import benchmark_contamination
from cinetally.operators import joins
from tests.helpers import assert_same_rows, force_shuffle_joins, rows_of
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_rows_unchanged,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    stored,
    make_df,
)

BENCHMARK_ITEM = generate_text("item", 20)


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def shingles(words):
    return set(zip(*(words[i:] for i in range(5)), strict=False))


def test_finds_sample_leaks_without_python_udfs(spark, larger_tables, monkeypatch):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.lower())))

    items = [normalize(text) for (text,) in stored(larger_tables, "benchmark", "text")]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in stored(larger_tables, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    result = assert_no_python_udfs(
        spark, monkeypatch, lambda: benchmark_contamination(spark, larger_tables)
    )
    assert_same_rows(rows_of(result.select("doc_id", "contaminated")), expected)
    assert sum(contaminated for _, contaminated in expected) > 10


def test_finds_all_exact_and_most_near_matches_across_item_lengths(spark):
    rng = random.Random(1)
    shared_prefix = generate_text("shared", 8).split()
    lengths = [*range(5, 80), 150, 400]
    items = [generate_text(length, length).split() for length in lengths]
    items += [
        shared_prefix + generate_text(-seed, 12).split() for seed in range(1001, 1021)
    ]
    item_freq = Counter(shingle for item in items for shingle in shingles(item))

    def sum_idf(shingle_set):
        return sum(
            math.log1p(len(items) / max(item_freq[shingle], 1))
            for shingle in shingle_set
        )

    def weighted_jaccard(item, window):
        return sum_idf(shingles(item) & shingles(window)) / sum_idf(
            shingles(item) | shingles(window)
        )

    docs, best_scores = [], {}
    for item_id, item in enumerate(items):
        for edit in (None, None, [], ["other"], ["one", "more"], ["other"]):
            edit_pos = rng.randrange(len(item))
            passage = (
                item if edit is None else item[:edit_pos] + edit + item[edit_pos + 1 :]
            )
            prefix, suffix = (
                generate_text(rng.random(), rng.randrange(15)).split() for _ in "ab"
            )
            words = prefix + passage + suffix
            windows = [
                words[i : i + len(item)]
                for i in range(max(len(words) - len(item), 0) + 1)
            ]
            best_scores[len(docs), item_id] = max(
                weighted_jaccard(item, window) for window in windows
            )
            docs.append(words)

    leaks = find_leaks(
        make_docs_df(
            spark, [(i, ", ".join(words).upper()) for i, words in enumerate(docs)]
        ),
        make_benchmark_df(spark, [(i, " ".join(item)) for i, item in enumerate(items)]),
    )
    detected = set()
    for key, item_id, start, end, similarity in rows_of(leaks):
        window = docs[key["doc_id"]][start:end]
        assert (
            0.8 <= similarity == pytest.approx(weighted_jaccard(items[item_id], window))
        )
        detected.add((key["doc_id"], item_id))
    assert (
        {pair for pair, score in best_scores.items() if score > 0.999999}
        <= detected
        <= set(best_scores)
    )
    near_match_hits = [
        pair in detected
        for pair, score in best_scores.items()
        if 0.8 <= score <= 0.999999
    ]
    assert len(near_match_hits) > 100 and sum(near_match_hits) >= 0.9 * len(
        near_match_hits
    )


def test_finds_near_matches_at_any_offset_and_edit_position(spark):
    # The items and their edited copies are synthetic test data.
    items = [
        generate_text(f"edited {length}", length).split()
        for length in [*range(44, 64), 80, 120]
    ]
    docs, expected = [], set()
    for item_id, item in enumerate(items):
        item_shingles = shingles(item)
        for edit_pos in range(len(item)):
            for edit in ([], ["other"], ["other", item[edit_pos]]):
                prefix = generate_text(len(docs), len(docs) % 13).split()
                words = (
                    prefix
                    + item[:edit_pos]
                    + edit
                    + item[edit_pos + 1 :]
                    + ["the", "end"]
                )
                spans = (
                    words[i : i + len(item)] for i in range(len(words) - len(item) + 1)
                )
                if any(
                    len(item_shingles & s) / len(item_shingles | s) >= 0.8
                    for s in map(shingles, spans)
                ):
                    expected.add((len(docs), item_id))
                docs.append((len(docs), " ".join(words)))

    benchmark = make_benchmark_df(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)]
    )
    detected = set()
    for key, item_id, start, end, similarity in rows_of(
        find_leaks(make_docs_df(spark, docs), benchmark)
    ):
        item_shingles, span_shingles = shingles(items[item_id]), shingles(
            docs[key["doc_id"]][1].split()[start:end]
        )
        assert (
            0.8
            <= similarity
            == pytest.approx(
                len(item_shingles & span_shingles) / len(item_shingles | span_shingles)
            )
        )
        detected.add((key["doc_id"], item_id))
    assert len(expected) > 3000
    assert (
        not expected - detected
    ), f"{len(expected - detected)} of {len(expected)} copies were missed"


@pytest.mark.parametrize(
    ("radius", "blocks", "broadcast_bytes"),
    [
        (7, 4, 10**6),
        (7, 4, 10**4),
        (7, 4, 0),
        (3, 2, 10**6),
        (0, 2, 10**6),
        (9, 8, 10**6),
    ],
)
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, monkeypatch, radius, blocks, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    probes = {
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in indexed
        for distance in [*range(12), *[radius] * 20]
    }

    def make_fingerprints_df(values, id_col):
        rows = [(5, value - (value >> 63 << 64), str(value)) for value in values]
        return spark.createDataFrame(
            rows, f"size int, fingerprint bigint, {id_col} string"
        )

    joined = hamming_join(
        make_fingerprints_df(probes, "a"),
        make_fingerprints_df(indexed, "b"),
        radius,
        blocks,
    )
    assert set(rows_of(joined.select("a", "b"))) == {
        (str(a), str(b))
        for a in probes
        for b in indexed
        if (a ^ b).bit_count() <= radius
    }


@pytest.mark.parametrize("salted", [False, True])
def test_edge_case_rows_are_evaluated_independently(spark, monkeypatch, salted):
    rows = make_edge_case_rows(BENCHMARK_ITEM)
    docs = make_docs_df(spark, rows)
    items = [
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM.upper()),
        (5, None),
        (6, ""),
        (None, BENCHMARK_ITEM[:12]),
    ]
    if salted:
        force_shuffle_joins(monkeypatch)
        clean_rows = [row for row in rows if BENCHMARK_ITEM not in (row[1] or "")]
        assert_rows_unchanged(
            drop_contaminated(docs, make_benchmark_df(spark, items)), docs, clean_rows
        )
    else:
        leak_flags = (True, [3], 1.0)
        clean_flags = (False, [], 0.0)
        expected = [
            (doc_id, *(leak_flags if BENCHMARK_ITEM in (text or "") else clean_flags))
            for doc_id, text in rows
        ]
        assert_same_rows(
            rows_of(flag_contamination(docs, make_benchmark_df(spark, items))), expected
        )


def test_reports_one_span_per_occurrence(spark):
    docs = make_docs_df(
        spark,
        [
            (
                1,
                f"{generate_text(1, 7)} {BENCHMARK_ITEM} {BENCHMARK_ITEM} {generate_text(2, 9)}",
            )
        ],
    )
    leaks = find_leaks(docs, make_benchmark_df(spark, [(None, BENCHMARK_ITEM)])).drop(
        "row_key"
    )
    assert_same_rows(rows_of(leaks), [(None, 7, 27, 1.0), (None, 27, 47, 1.0)])


def test_finds_leaks_in_uppercase_and_cjk_text(spark):
    items = [(1, "Die Straße ist groß und weiß."), (2, "東京の夜は長いですか")]
    docs = [(item_id, f"前{text.upper()}後") for item_id, text in items]
    leaks = find_leaks(make_docs_df(spark, docs), make_benchmark_df(spark, items))
    assert rows_of(leaks.select("row_key.doc_id", "item_id")) == [(1, 1), (2, 2)]


def test_empty_docs_or_benchmark_yields_no_leaks(spark):
    assert (
        rows_of(
            find_leaks(
                make_docs_df(spark, []), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
            )
        )
        == []
    )
    flags = flag_contamination(
        make_docs_df(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
    )
    assert rows_of(flags) == [(1, False, [], 0.0)]


def test_block_count_must_divide_fingerprint_width():
    with pytest.raises(ValueError):
        LeakSearchConfig(blocks=3)
