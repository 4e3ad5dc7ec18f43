"""Tests for catalog line parsing, tokenization and the genre, year and word counts."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cinetally import (
    genre_counts,
    parse_catalog,
    report_counts,
    word_counts,
    year_counts,
)
from cinetally.operators import ingest, terms
from tests.helpers import (
    assert_same_rows,
    make_lines_df,
    reference_counts,
    reference_words,
    rows_of,
    make_table_df,
)
from tests.samples import HEADER, MALFORMED_LINES, MOVIE_LINES, EDGE_CASE_MOVIE_LINES

fast_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def test_parses_well_formed_lines(spark):
    expected = MOVIE_LINES | EDGE_CASE_MOVIE_LINES
    movies_df = parse_catalog(
        make_lines_df(spark, [HEADER, *expected, 'movieId,"odd header'])
    )
    assert movies_df.dtypes == [
        ("movie_id", "bigint"),
        ("title", "string"),
        ("year", "string"),
        ("genres", "array<string>"),
    ]
    assert_same_rows(rows_of(movies_df), expected.values())


def test_malformed_lines_are_tagged_with_error_reason(spark):
    expected = MALFORMED_LINES | {None: "null_line"}
    lines_df = make_lines_df(spark, [HEADER, *MOVIE_LINES, *expected])
    assert dict(rows_of(ingest.filter_malformed(lines_df))) == expected
    assert_same_rows(
        rows_of(parse_catalog(lines_df, strict=False)), MOVIE_LINES.values()
    )


@pytest.mark.parametrize("line", [*MALFORMED_LINES, None])
def test_malformed_line_fails_every_report_and_appears_in_error(spark, line):
    movies_df = parse_catalog(make_lines_df(spark, ["1,Fine (1999),Drama", line]))
    for report in (genre_counts, year_counts, word_counts):
        with pytest.raises(
            PySparkException, match="Malformed catalog line"
        ) as exc_info:
            report(movies_df).collect()
        assert (line or "") in str(exc_info.value)


def test_parses_very_long_lines_without_truncation(spark):
    long_line = "1," + '"a,b" ' * 50_000 + "Finale (1999),Drama"
    lines_df = make_lines_df(spark, [long_line, long_line + '"', "2," + "," * 200_000])
    title = "a,b " * 50_000 + "Finale"
    assert rows_of(parse_catalog(lines_df, strict=False)) == [
        (1, title, "1999", ["Drama"])
    ]


@pytest.mark.parametrize(
    ("title", "expected"),
    [
        ("King's Moth-Man R.U.N.", ["kings", "mothman"]),
        ("Amélie Café 東京 İzmir Kelvin", ["amlie", "izmir", "kelvin"]),
        ("Cold\tWind\fblue\vmoon dark star", ["cold", "wind", "bluemoon", "darkstar"]),
        (
            "Tight(1999) 2049 a_b_c_d\r\necho ECHO",
            ["tight1999", "2049", "abcd", "echo", "echo"],
        ),
        (None, []),
    ],
)
def test_tokenizes_and_normalizes_titles(spark, title, expected):
    counts_df = word_counts(make_lines_df(spark, [title]), "value", threshold=0)
    assert dict(rows_of(counts_df)) == Counter(expected)


def test_threshold_is_exclusive_and_min_length_is_configurable(spark):
    texts_df = make_lines_df(spark, ["hundred " * 100, "above " * 101, "ox " * 101])
    assert rows_of(word_counts(texts_df, "value")) == [("above", 101)]
    assert rows_of(word_counts(texts_df, "value", min_length=2)) == [
        ("above", 101),
        ("ox", 101),
    ]
    assert rows_of(word_counts(texts_df, "value", threshold=-1)) == [
        ("above", 101),
        ("hundred", 100),
    ]


@fast_settings
@given(
    st.lists(st.text(st.sampled_from("aZ9 \t\v -İΣ") | st.characters(codec="utf-8")))
)
def test_stepwise_and_combined_tokenization_match(spark, texts):
    texts_df = make_lines_df(spark, texts)
    stepwise_df = terms.normalize_words(terms.explode_words(texts_df, "value"))
    stepwise_df = terms.filter_min_length(stepwise_df, min_length=2)
    expected = [(text, word) for text in texts for word in reference_words(text, 2)]
    assert_same_rows(rows_of(stepwise_df), expected)
    assert_same_rows(rows_of(terms.word_occurrences(texts_df, "value", 2)), expected)


def reference_split_fields(line):
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return None if in_quotes else fields


@fast_settings
@given(st.lists(st.text('a|,,""', max_size=12), min_size=40, max_size=80))
def test_fields_split_at_commas_outside_quotes(spark, suffixes):
    lines = [f"5,{suffix}" for suffix in suffixes]
    parsed_lines = [(line, reference_split_fields(line)) for line in lines]
    expected = [
        (line, *fields[:3])
        for line, fields in parsed_lines
        if fields and any(fields[2:])
    ]
    fields_df = ingest.split_fields(
        ingest.filter_well_formed(make_lines_df(spark, lines))
    )
    assert_same_rows(rows_of(fields_df), expected)


edge_case_text = st.none() | st.text('Aa ,"|\r\n(1)', max_size=8)
stored_movies = st.lists(
    st.tuples(
        st.integers(-(2**63), 2**63 - 1),
        edge_case_text,
        edge_case_text,
        st.none() | st.lists(edge_case_text, max_size=3),
    ),
    max_size=30,
)


@fast_settings
@given(stored_movies)
def test_format_catalog_always_produces_well_formed_lines(spark, movies):
    lines_df = ingest.format_catalog(make_table_df(spark, "movies", movies))
    parsed_ids = [row[0] for row in rows_of(parse_catalog(lines_df))]
    assert sorted(parsed_ids) == sorted(movie[0] for movie in movies)


@fast_settings
@given(stored_movies, st.integers(1, 5))
def test_counts_do_not_depend_on_partitioning(spark, movies, num_partitions):
    counts_df = report_counts(
        make_table_df(spark, "movies", movies).repartition(num_partitions), threshold=0
    )
    assert {
        (report, key): n for report, key, n in rows_of(counts_df)
    } == reference_counts(movies)
