"""Tests for fuzzy matching and movie similarity against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest
from cinetally.matching.typos import (
    match_to_catalog,
    find_misspelled_words,
    find_unmatched_movies,
)
from cinetally.operators import spelling
from cinetally.plans.matching import similar_movies
from tests.helpers import (
    assert_same_rows,
    force_shuffle_joins,
    reference_features,
    rows_of,
    settings,
    measure_shuffle_bytes,
    stored_rows,
    make_table_df,
)


def generate_single_edits(key, alphabet):
    splits = [(key[:pos], key[pos:]) for pos in range(len(key) + 1)]
    return {
        head + letter + tail[skip:]
        for head, tail in splits
        for letter in ["", *alphabet]
        for skip in (0, 1)
    }


def test_matches_single_edit_at_any_position_and_key_length(spark):
    rng = random.Random(2)
    lengths = [*range(1, 14), 6, 6, 192, 193, 400]
    keys = ["".join(rng.choices("xyz", k=length)) for length in lengths]
    catalog = list(enumerate(keys))
    queries = sorted(
        {
            title
            for key in keys
            for title in [*generate_single_edits(key, "xq"), f"q{key}q"]
        }
    )
    edits_by_key = {key: generate_single_edits(key, "xyzq") for key in keys}

    def find_best_match(title):
        candidates = [(0, i) for i, key in catalog if key == title]
        candidates += [
            (1, i) for i, key in catalog if title and title in edits_by_key[key]
        ]
        return tuple(reversed(min(candidates, default=(None, None))))

    movies_df = make_table_df(
        spark, "movies", [(i, key, "1999", None) for i, key in catalog]
    )
    lines_df = make_table_df(
        spark, "movies", [(i, t, "1999", None) for i, t in enumerate(queries)]
    )
    matched_df = match_to_catalog(
        lines_df.withColumnRenamed("movie_id", "no"), movies_df, "no"
    )
    expected = [
        (i, title, "1999", *find_best_match(title)) for i, title in enumerate(queries)
    ]
    assert_same_rows(rows_of(matched_df), expected)


@pytest.mark.parametrize(
    ("max_sharers", "at_scale"), [(0, False), (2, True), (1000, False)]
)
def test_one_edit_join_is_independent_of_affix_skew_threshold(
    spark, monkeypatch, max_sharers, at_scale
):
    monkeypatch.setattr(spelling, "_MAX_SHARERS", max_sharers)
    if at_scale:
        force_shuffle_joins(monkeypatch)
    rng = random.Random(3)
    keys = [
        "".join(rng.choices("xy", k=length))
        for length in [*range(1, 21)] * 4 + [193, 400]
    ]
    edits_by_key = {key: generate_single_edits(key, "xy") for key in keys}
    texts = {text for edits in edits_by_key.values() for text in edits}
    queries_df = spark.createDataFrame(
        [(text,) for text in [*texts, None]], "text string"
    )
    keys_df = spark.createDataFrame(
        [(key,) for key in [*edits_by_key, "", None]], "key string"
    )
    pairs = set(rows_of(spelling.one_edit_join(queries_df, "text", keys_df, "key")))
    assert pairs == {
        (text, key) for key, edits in edits_by_key.items() for text in edits - {key}
    }


def test_one_edit_join_shuffle_is_bounded_for_rare_affixes(spark):
    keys_df = spark.range(20_000).selectExpr("md5(string(id)) AS key")
    queries_df = keys_df.selectExpr("overlay(key, 'x', 5) AS text")

    def run_join():
        assert (
            spelling.one_edit_join(queries_df, "text", keys_df, "key").count() == 20_000
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_bytes = measure_shuffle_bytes(
            spark, queries_df.union(keys_df).repartition("text").toArrow
        )
        assert measure_shuffle_bytes(spark, run_join) < 5 * baseline_bytes


def test_null_and_empty_keys_never_match_and_duplicates_are_preserved(spark):
    invalid_keys = [(None, "1999"), ("The", "1999"), ("Harbor", None), ("Harbor", "0")]
    catalog = [
        (7, "Harbor", "1999"),
        (7, "Harbor", "1999"),
        (7, "X", "1999"),
        (3, "Harbr", "1999"),
    ]
    catalog += [(1, *title_year) for title_year in invalid_keys]
    queries = [
        (1, "Harbor", "1999"),
        (1, "Harbor", "1999"),
        (1, "Harber", "1999"),
        (2, "Y", "1999"),
    ]
    queries += [(3, *title_year) for title_year in [*invalid_keys, ("Harbor", "2000")]]
    lines_df, movies_df = (
        make_table_df(spark, "movies", [(*r, None) for r in t])
        for t in (queries, catalog)
    )
    expected = [
        *[(1, "harbor", "1999", 7, 0)] * 2,
        (1, "harber", "1999", 3, 1),
        (2, "y", "1999", 7, 1),
        *[(3, key, "1999", None, None) for key in (None, "")],
        *[(3, "harbor", year, None, None) for year in (None, "0", "2000")],
    ]
    matched_df = match_to_catalog(
        lines_df.withColumnRenamed("movie_id", "no"), movies_df, "no"
    )
    assert_same_rows(rows_of(matched_df), expected)


def test_titles_are_not_reshuffled_after_grouping(spark):
    titles_df = spark.range(20_000).selectExpr(
        "id", "sha2(string(id), 512) AS title", "'1999' AS year"
    )
    movies_df = titles_df.withColumnRenamed("id", "movie_id")

    def run_match():
        assert (
            match_to_catalog(titles_df, movies_df, "id").filter("movie_id = id").count()
            == 20_000
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_bytes = measure_shuffle_bytes(
            spark, titles_df.repartition("title").toArrow
        )
        # Each side is grouped once, and the catalog is keyed by both title prefix and suffix.
        assert measure_shuffle_bytes(spark, run_match) < 5 * baseline_bytes


def test_new_movie_requires_multiple_providers_and_no_catalog_match(spark):
    lines = [
        *((provider, "Silent Harbour", "1999") for provider in ("acme", "zenith")),
        *((provider, "Silent Harbor", "2001") for provider in ("acme", "zenith", None)),
        *((provider, "Paper King", "1999") for provider in ("acme", "acme", None)),
        *((provider, "Undated", "0") for provider in ("acme", "zenith")),
    ]
    delivered_df = spark.createDataFrame(
        [(line_id, *line) for line_id, line in enumerate(lines)],
        "line_id bigint, provider string, title string, year string",
    )
    movies_df = make_table_df(
        spark, "movies", [(1, "Silent Harbor, The", "1999", None)]
    )
    assert rows_of(find_unmatched_movies(delivered_df, movies_df)) == [
        ("2001", "silent harbor", 3, 2, 2)
    ]


def test_corrects_rare_word_to_most_frequent_word_within_one_edit(spark):
    frequencies = {
        "night": 50,
        "light": 30,
        "might": 1,
        "nigt": 2,
        "nights": 3,
        "nigth": 1,
        "night2": 1,
    }
    rows = [
        (i, f"{word} " * n, None, None)
        for i, (word, n) in enumerate(frequencies.items())
    ]
    corrections_df = find_misspelled_words(
        make_table_df(spark, "movies", rows), threshold=10
    )
    assert rows_of(corrections_df) == [
        ("might", 1, "night", 50),
        ("nigt", 2, "night", 50),
    ]


def reference_similar_movies(features_by_movie):
    """For each movie, rank the movies that share a title word by descending Jaccard similarity."""
    inverted_index = defaultdict(set)
    for movie_id, features in features_by_movie.items():
        for feature in features:
            inverted_index[feature].add(movie_id)
    ranking = {}
    for movie_id, features in features_by_movie.items():
        candidates = set().union(
            *(inverted_index[f] for f in features if f.startswith("w:"))
        ) - {movie_id}
        scored = [
            (
                c,
                len(features & features_by_movie[c])
                / len(features | features_by_movie[c]),
            )
            for c in candidates
        ]
        ranking[movie_id] = sorted(scored, key=lambda pair: (-pair[1], pair[0]))
    return ranking


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_similar_movies_have_exact_scores_and_are_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ranking = reference_similar_movies(
        reference_features(stored_rows(data_dir, "movies"))
    )
    actual = defaultdict(dict)
    for movie_id, other_id, similarity, rank in rows_of(
        similar_movies(spark, data_dir)
    ):
        actual[movie_id][rank] = (other_id, similarity)

    for movie_id, neighbours in ranking.items():
        top_k = [actual[movie_id][rank] for rank in range(1, len(neighbours[:3]) + 1)]
        assert len(actual[movie_id]) == len(top_k)
        assert top_k == [neighbour for neighbour in neighbours if neighbour in top_k]
    optimal_sum = sum(
        similarity
        for neighbours in ranking.values()
        for _, similarity in neighbours[:3]
    )
    actual_sum = sum(
        similarity for top_k in actual.values() for _, similarity in top_k.values()
    )
    assert actual_sum >= 0.95 * optimal_sum


def test_similar_movies_shuffle_bytes_per_movie_are_bounded(spark, larger_tables):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows_of(similar_movies(spark, larger_tables))
    )
    assert 0 < shuffle_bytes < 700 * len(stored_rows(larger_tables, "movies"))
