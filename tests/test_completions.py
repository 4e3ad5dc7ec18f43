"""Tests for the autocomplete table: correctness against brute force, and shuffle size."""

import random
from collections import Counter, defaultdict

import pytest

from cinetally.analytics import search
from cinetally.operators import joins
from cinetally.sources.tables import write_table
from tests.helpers import (
    assert_same_rows,
    reference_words,
    rows_of,
    measure_shuffle_bytes,
)

SCHEMA = "movie_id bigint, title string"


def reference_completions(movies, k):
    movie_words = {
        (movie_id, word)
        for movie_id, title in movies
        for word in reference_words(title)
    }
    counts = Counter(word for _, word in movie_words)
    words_by_prefix = defaultdict(list)
    for word in sorted(counts, key=lambda word: (-counts[word], word)):
        for length in range(1, len(word) + 1):
            words_by_prefix[word[:length]].append(word)
    return [
        (prefix, word, counts[word], rank, len(words))
        for prefix, words in words_by_prefix.items()
        for rank, word in enumerate(words[:k], start=1)
    ]


@pytest.fixture(scope="module")
def untidy_movies():
    """Synthetic movies with null and empty titles, duplicate rows, and duplicate or null ids."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abC", k=rng.randrange(3, 9))) for _ in range(600)]
    movies = [
        (rng.randrange(900), " ".join(rng.choices(words, k=3))) for _ in range(700)
    ]
    edge_cases = [
        (1000, None),
        (1001, ""),
        (1002, "Echo ECHO e-cho"),
        (1003, "Echo"),
        (1003, None),
    ]
    return [*movies, *movies[:50], *edge_cases, (None, "Echo"), (None, "Echo Échos")]


@pytest.mark.parametrize(
    ("max_stem_words", "k"), [(1, 3), (5, 3), (1000, 3), (5, 2000)]
)
def test_completions_match_reference_for_any_stem_threshold(
    spark, monkeypatch, untidy_movies, max_stem_words, k
):
    monkeypatch.setattr(search, "_MAX_STEM_WORDS", max_stem_words)
    completions_df = search.build_word_completions(
        spark.createDataFrame(untidy_movies, SCHEMA), k
    )
    assert_same_rows(rows_of(completions_df), reference_completions(untidy_movies, k))


def test_words_are_not_shuffled_once_per_prefix(spark):
    movies_df = spark.range(20_000).selectExpr(
        "id AS movie_id", "md5(string(id)) AS title"
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, movies_df.repartition("title").toArrow
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: search.build_word_completions(movies_df).toArrow()
        )
        < 8 * baseline_bytes
    )


def test_word_counts_for_unique_movie_ids_are_aggregated_before_shuffle(
    spark, tmp_path
):
    title = " ".join(f"word{i}" for i in range(30))
    source_df = spark.range(20_000).selectExpr("id AS movie_id", f"'{title}' AS title")
    movies_df = write_table(source_df, f"{tmp_path}/movies")
    baseline_bytes = measure_shuffle_bytes(
        spark, movies_df.select("movie_id").repartition("movie_id").toArrow
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: search.build_word_completions(movies_df).toArrow()
        )
        < 3 * baseline_bytes
    )


def test_saturated_duplicate_id_filter_does_not_change_counts(
    spark, monkeypatch, untidy_movies
):
    monkeypatch.setattr(joins, "_FILTER_BLOCKS", 1)
    completions_df = search.build_word_completions(
        spark.createDataFrame(untidy_movies, SCHEMA)
    )
    assert_same_rows(rows_of(completions_df), reference_completions(untidy_movies, 10))
