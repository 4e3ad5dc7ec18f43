"""Tests for the physical plan properties that job performance at scale depends on."""

import re

import pytest

from cinetally import (
    genre_counts,
    parse_catalog,
    report_counts,
    word_counts,
    year_counts,
)
from cinetally.operators.changes import latest_changes
from cinetally.operators.joins import lookup_join
from cinetally.plans import audits, genres, matching, words
from cinetally.sources.tables import load_table, repartition_if_small


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def list_plan_operators(plan):
    """Return the plan's operator names in order from source to result."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "report", [genre_counts, year_counts, word_counts, report_counts]
)
def test_report_scans_once_and_shuffles_partial_aggregates_once(
    spark, sample_tables, plan_of, report
):
    plan = plan_of(
        report(parse_catalog(load_table(spark, sample_tables, "catalog_lines")))
    )
    operators = list_plan_operators(plan)
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert "ReadSchema: struct<value:string>" in plan
    assert not re.search("Python|Arrow|lambdafunction", plan)


@pytest.mark.parametrize(
    ("report", "fields"),
    [(genre_counts, 1), (year_counts, 1), (word_counts, 1), (report_counts, 2)],
)
def test_report_extracts_each_required_field_once(
    spark, sample_tables, plan_of, report, fields
):
    plan = plan_of(
        report(parse_catalog(load_table(spark, sample_tables, "catalog_lines")))
    )
    assert plan.count("regexp_extract(") == fields


def test_filter_does_not_recompute_title_key(spark, sample_tables, plan_of):
    assert (
        plan_of(matching.remake_gaps(spark, sample_tables)).count("regexp_extract_all(")
        == 1
    )


@pytest.mark.parametrize(
    "query", [audits.extra_field_audit, audits.year_parse_audit, matching.title_cleanup]
)
def test_row_level_queries_do_not_shuffle(spark, sample_tables, plan_of, query):
    assert "Exchange" not in list_plan_operators(plan_of(query(spark, sample_tables)))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (genres.genre_year_cube, "year:string,genres:array<string>"),
        (genres.release_year_trend, "year:string"),
        (words.title_phrase_counts, "title:string"),
        (words.word_threshold_curve, "title:string"),
        (words.vocabulary_growth_by_year, "title:string,year:string"),
    ],
)
def test_query_prunes_columns_and_scans_once(
    spark, sample_tables, plan_of, query, columns
):
    assert re.findall(
        "ReadSchema: struct<(.*)>", plan_of(query(spark, sample_tables))
    ) == [columns]


def test_latest_changes_applies_window_group_limit_before_shuffle(
    spark, sample_tables, plan_of
):
    operators = list_plan_operators(
        plan_of(latest_changes(load_table(spark, sample_tables, "movie_changes")))
    )
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_index_lookup_pushes_down_word_filter(spark, sample_tables, plan_of):
    plan = plan_of(words.indexed_title_lookup(spark, sample_tables))
    assert re.search(r"PushedFilters: \[In\(word, \[.*harbor", plan)


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (10**6, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_by_byte_size_not_row_count(
    spark, plan_of, length, join
):
    lookup_df = spark.range(40).selectExpr(
        "id", f"repeat(string(id), {length}) AS text"
    )
    operators = list_plan_operators(
        plan_of(lookup_join(spark.range(1000), lookup_df, ["id"]))
    )
    assert [op for op in operators if op.endswith("Join")][-1] == join


def test_only_small_tables_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    large_df = spark.range(1000, numPartitions=parallelism + 1)
    assert repartition_if_small(large_df) is large_df
    assert (
        repartition_if_small(spark.range(1000, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
