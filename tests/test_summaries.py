"""Check that sketch-based estimates stay within their error bounds of the exact counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, when

from cinetally import parse_catalog
from cinetally.analytics import summaries
from cinetally.plans.summaries import approx_frequent_words, approx_vocabulary_size
from cinetally.sources.tables import load_table
from tests.helpers import reference_words, rows_of, make_table_df

ALL_TABLES = ["larger_tables", "awkward_tables", "empty_tables"]


def parsed(spark, data_dir):
    movies_df = parse_catalog(load_table(spark, data_dir, "catalog_lines"))
    return rows_of(movies_df.select("provider", "movie_id", "title"))


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.total()
    estimates = {word: n for word, n, _ in result}
    assert len(estimates) == len(result)
    assert {word for word, n in exact_counts.items() if n > 0.002 * total} <= set(
        estimates
    )
    for word, estimate, total_n in result:
        assert total_n == total
        assert exact_counts[word] >= 0.001 * total
        assert abs(estimate - exact_counts[word]) <= 0.00025 * total


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_distinct_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    movies_by_group = defaultdict(list, {("all", None): []})
    for provider, movie_id, title in parsed(spark, data_dir):
        movies_by_group["provider", provider].append((movie_id, title))
        movies_by_group["all", None].append((movie_id, title))

    result = rows_of(approx_vocabulary_size(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(movies_by_group.keys())
    for scope, provider, line_count, distinct_words, distinct_ids in result:
        movies = movies_by_group[scope, provider]
        words = {word for _, title in movies for word in reference_words(title)}
        assert line_count == len(movies)
        assert distinct_words == pytest.approx(len(words), rel=0.05, abs=2)
        assert distinct_ids == pytest.approx(len(dict(movies)), rel=0.05, abs=2)


def test_sketches_are_mergeable_across_exports(spark):
    def build_sketches(*provider_lines):
        rows = [("a.csv", i, *line) for i, line in enumerate(provider_lines)]
        return summaries.build_provider_sketches(
            make_table_df(spark, "catalog_lines", rows)
        )

    first_df = build_sketches(
        ("acme", "1,Silent Harbor,Drama"), (None, "2,Up,Drama"), ("bad", "x")
    )
    second_df = build_sketches(("acme", "+01,Silent Night,Drama"))
    assert rows_of(summaries.estimate_distinct_counts(first_df.union(second_df))) == [
        ("all", None, 3, 3, 2),
        ("provider", "acme", 2, 3, 1),
        ("provider", None, 1, 0, 1),
    ]


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_heavy_hitters_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        word for *_, title in parsed(spark, data_dir) for word in reference_words(title)
    )
    assert_heavy_hitters(rows_of(approx_frequent_words(spark, data_dir)), exact_counts)


def test_heavy_hitters_are_retained_when_followed_by_many_rare_words(spark):
    id_col = col("id")
    word_col = (
        when(id_col < 401, "early")
        .when(id_col < 600, "almost")
        .when(id_col % 450 == 0, "scattered")
        .otherwise(concat(lit("rare"), id_col))
    )
    lines_df = spark.range(200_000, numPartitions=4).select(
        concat(lit("1,"), word_col, lit(",Drama")).alias("value")
    )
    exact_counts = Counter(line.split(",")[1] for (line,) in rows_of(lines_df))
    result = rows_of(summaries.find_heavy_hitters(lines_df))
    assert [row[0] for row in result] == ["early", "scattered"]
    assert_heavy_hitters(result, exact_counts)
