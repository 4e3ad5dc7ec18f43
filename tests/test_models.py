"""Tests for the models: holdout accuracy, recovery of synthetic structure and degenerate input."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinetally.models import genre_classifier, year_estimator
from cinetally.models.clusters import cluster_movies
from cinetally.models.topics import compute_movie_topics, fit_word_weights
from cinetally.operators import joins
from cinetally.operators.counts import word_counts
from cinetally.sources.tables import load_table
from tests.helpers import (
    assert_same_rows,
    rows_of,
    measure_shuffle_bytes,
    stored_rows,
    make_table_df,
)

WORDS_BY_GENRE = {
    "Horror": ["crypt", "fangs", "haunted", "grave", "curse"],
    "Western": ["outlaw", "saloon", "sheriff", "canyon", "saddle"],
    "Sci-Fi": ["orbit", "quantum", "android", "nebula", "plasma"],
}
GENRE_BY_WORD = {
    word: genre for genre, words in WORDS_BY_GENRE.items() for word in words
}


@pytest.fixture
def themed_movies():
    """Return movies whose title words predict genre and period, plus two with no usable words."""
    rng = random.Random(6)
    movies = [(1000, None, None, None), (1001, "It", "0", [None])]
    for movie_id in range(600):
        genre, words = list(WORDS_BY_GENRE.items())[movie_id % 3]
        year = str(1930 + 40 * (movie_id % 3) + rng.randrange(5))
        movies.append((movie_id, " ".join(rng.sample(words, 3)), year, [genre]))
    return movies


@pytest.fixture
def terms(spark):
    return make_table_df(
        spark, "genre_terms", [(genre.lower(), None) for genre in WORDS_BY_GENRE]
    )


def test_holdout_labels_do_not_leak_into_training(
    spark, themed_movies, terms, tmp_path
):
    mislabelled_movies = [
        (
            (movie_id, title, "1800", ["Western"])
            if movie_id in range(0, 600, 5)
            else movie
        )
        for movie in themed_movies
        for movie_id, title, *_ in [movie]
    ]
    genre_dfs, year_dfs = [], []
    for name, rows in (("true", themed_movies), ("false", mislabelled_movies)):
        movies_df = make_table_df(spark, "movies", rows)
        genre_dfs.append(
            genre_classifier.suggest_genres(movies_df, terms, f"{tmp_path}/g-{name}")
        )
        no_genres_df = make_table_df(
            spark, "movies", [(*row[:3], None) for row in rows]
        )
        year_dfs.append(
            year_estimator.estimate_years(no_genres_df, f"{tmp_path}/y-{name}")
        )
    assert_same_rows(*map(rows_of, genre_dfs))
    assert_same_rows(*(rows_of(df.drop("known_year")) for df in year_dfs))


def test_saved_models_score_new_movies(spark, themed_movies, terms, tmp_path):
    movies_df = make_table_df(spark, "movies", themed_movies)
    genre_classifier.suggest_genres(movies_df, terms, f"{tmp_path}/genres")
    year_estimator.estimate_years(movies_df, f"{tmp_path}/years")

    new_df = make_table_df(
        spark, "movies", [(1, "The Crypt", None, None), (2, "Nebula 9", None, None)]
    )
    genres = rows_of(
        genre_classifier.predict(
            new_df, new_df.select("movie_id"), f"{tmp_path}/genres"
        )
    )
    assert [row[:2] for row in genres] == [(1, "horror"), (2, "sci-fi")]
    years = dict(
        rows_of(
            year_estimator.predict(
                new_df, new_df.select("movie_id"), f"{tmp_path}/years"
            )
        )
    )
    assert years[1] < 1945 and years[2] > 2000


def test_predictions_are_null_without_training_data(spark, terms, tmp_path):
    movies_df = make_table_df(
        spark, "movies", [(5, "Crypt", "1999", ["Horror"]), (6, None, None, None)]
    )
    assert rows_of(
        genre_classifier.suggest_genres(movies_df, terms, f"{tmp_path}/genres")
    ) == [
        (5, "holdout", None, None),
        (6, "unlabelled", None, None),
    ]
    assert rows_of(year_estimator.estimate_years(movies_df, f"{tmp_path}/years")) == [
        (5, "holdout", 1999, None),
        (6, "undated", None, None),
    ]


def test_fewer_distinct_movies_than_clusters(spark):
    rows = [(1, None, None, None), (2, "It", None, []), (3, "Night", None, None)]
    result = rows_of(cluster_movies(make_table_df(spark, "movies", rows)))
    assert [row[2] for row in result] == [0, 0, 0]
    assert result[0][1] == result[1][1] != result[2][1]


def test_recovers_synthetic_topics(spark, themed_movies):
    topics_df = compute_movie_topics(
        make_table_df(spark, "movies", themed_movies), topic_count=3, leading_words=5
    )
    topics_by_movie = defaultdict(list)
    for movie_id, _, share, topic_words in rows_of(topics_df):
        topics_by_movie[movie_id].append((share, topic_words))
    assert topics_by_movie[1000] == topics_by_movie[1001] == [(None, None)]
    for movie_id, _, _, (genre,) in themed_movies[2:]:
        share, topic_words = max(topics_by_movie[movie_id])
        assert (
            share > 0.6
            and sum(share for share, _ in topics_by_movie[movie_id]) <= 1 + 1e-9
        )
        assert sorted(topic_words.split()) == sorted(WORDS_BY_GENRE[genre])


def load_first_genres(data_dir):
    """Return (movie_id, title, first listed genre) for each movie that has a genre."""
    movies = stored_rows(data_dir, "movies")
    return [
        (movie_id, title, genres[0]) for movie_id, title, _, genres in movies if genres
    ]


def most_common_per_key(pairs):
    counts = defaultdict(Counter)
    for key, value in pairs:
        counts[key][value] += 1
    return {
        key: value_counts.most_common(1)[0][0] for key, value_counts in counts.items()
    }


def test_recovers_topics_from_large_uniform_vocabulary(spark):
    rng = random.Random(1)
    titles = [
        [f"t{i % 3}w{word}" for word in rng.sample(range(2000), 4)]
        for i in range(24_000)
    ]
    rows = [(i, " ".join(title), None, None) for i, title in enumerate(titles)]
    topics_df = compute_movie_topics(
        make_table_df(spark, "movies", rows), topic_count=3, min_share=1
    )
    assignment_counts = Counter(
        (movie_id % 3, topic_no) for movie_id, topic_no, *_ in rows_of(topics_df)
    )
    assert sorted(topic_no for _, topic_no in assignment_counts) == [0, 1, 2]
    assert set(assignment_counts.values()) == {8000}


def test_additional_passes_do_not_reshuffle_word_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    pairs_df = spark.range(400 * 400).selectExpr(
        "string(id % 400) AS word",
        "string(id DIV 400) AS other",
        "abs(hash(id) / 1e9) AS strength",
    )
    pairs_df = pairs_df.filter("word != other")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: fit_word_weights(pairs_df, 2, passes=4))
        < 40 * pairs_df.count()
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_topics_are_unchanged_when_vocabulary_is_partially_broadcast(
    spark, sample_tables, monkeypatch
):
    movies_df = load_table(spark, sample_tables, "movies")
    expected = rows_of(compute_movie_topics(movies_df, topic_count=3, passes=2))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert_same_rows(
        rows_of(compute_movie_topics(movies_df, topic_count=3, passes=2)), expected
    )


def test_genre_classifier_supports_hundreds_of_classes(spark, tmp_path):
    terms_df = make_table_df(
        spark, "genre_terms", [(f"genre{i}", None) for i in range(301)]
    )
    rows = [
        (i, f"Story About{i % 301}", None, [f"Genre{i % 301}"]) for i in range(3010)
    ]
    movies_df = make_table_df(spark, "movies", rows)
    predictions = rows_of(
        genre_classifier.suggest_genres(movies_df, terms_df, f"{tmp_path}/model")
    )
    assert sorted(row[:3] for row in predictions) == [
        (i, "holdout", f"genre{i % 301}") for i in range(0, 3010, 5)
    ]
