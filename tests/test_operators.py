"""Tests for the generic operators against brute force, with low limits to exercise splitting."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, groupby
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, desc, least, lit, nullif, when

from cinetally.operators import joins
from cinetally.operators.counts import count_by
from cinetally.operators.graph import connected_components, pagerank, transitive_closure
from cinetally.operators.joins import lookup_join, salted_join, sparse_join
from cinetally.operators.ordering import collapse_runs, add_row_numbers
from cinetally.operators.ranking import top_k_per_group
from tests.helpers import assert_same_rows, force_shuffle_joins, rows_of, settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def at_scale(spark):
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, at_scale, how):
    key = when(col("id") % 2 == 0, 0).when(col("id") > 10, col("id") % 500)
    df = spark.range(8000).withColumn("key", key)
    lookup_df = count_by(df, "key").filter(col("key") < 450)
    joined_df = salted_join(df, lookup_df, ["key"], "n", how, rows_per_task=100)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))
    assert max(joined_df.rdd.glom().map(len).collect()) < 2000


@pytest.fixture
def copies_and_ids(spark):
    """Return a DataFrame in which every third row is an exact duplicate, and a subset of IDs."""
    movie_id = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("movie_id")
    df = spark.range(9000, numPartitions=30).select(movie_id)
    return df, spark.range(0, 9000, 50).toDF("movie_id")


def test_salted_join_detects_hot_key_and_distributes_duplicate_rows(
    at_scale, copies_and_ids
):
    df, ids_df = copies_and_ids
    joined_df = salted_join(df, ids_df, ["movie_id"], rows_per_task=200)
    assert rows_of(joined_df) == rows_of(df.join(ids_df, "movie_id"))
    assert max(joined_df.rdd.glom().map(len).collect()) < 1500


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_lookup_join_result_is_unchanged_above_broadcast_threshold(
    copies_and_ids, monkeypatch, how
):
    df, ids_df = copies_and_ids
    broadcast_result = rows_of(lookup_join(df, ids_df, ["movie_id"], how=how))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "salted_join", partial(salted_join, rows_per_task=200))
    assert rows_of(lookup_join(df, ids_df, ["movie_id"], how=how)) == broadcast_result
    assert broadcast_result == rows_of(df.join(ids_df, "movie_id", how))


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("blocks", "most_shuffled"), [(1, 20_000), (16, 1200), (1 << 19, 410)]
)
def test_sparse_join_is_exact_and_shuffles_few_unmatched_rows(
    spark, monkeypatch, how, blocks, most_shuffled
):
    df = spark.range(20_000).select(nullif("id", lit(50)).alias("key"), "id")
    lookup_df = df.filter("id % 50 = 0").withColumnRenamed("id", "found")
    salted_join_spy = Mock(wraps=salted_join)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "_FILTER_BLOCKS", blocks)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    joined_df = sparse_join(df, lookup_df, ["key"], how=how)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))
    assert salted_join_spy.call_args.args[0].count() <= most_shuffled


def test_sparse_join_rejects_mismatched_key_types_and_unsupported_join_type(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="same types"):
        sparse_join(df, df.select(col("id").cast("int")), ["id"])
    with pytest.raises(ValueError, match="left_anti"):
        sparse_join(df, df, ["id"], how="left")


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_with_small_and_large_k(spark, k):
    df = spark.range(20_000, numPartitions=4).withColumn("key", least("id", lit(1)))
    expected = [(0, 0, 1), *((20_000 - rank, 1, rank) for rank in range(1, k + 1))]
    assert_same_rows(
        rows_of(top_k_per_group(df, ["key"], [desc("id")], k, "place")), expected
    )


def test_rows_are_numbered_across_partitions(spark, at_scale):
    sorted_df = (
        spark.range(1000).select(col("id").cast("string").alias("key")).orderBy("key")
    )
    keys = sorted(str(number) for number in range(1000))
    assert dict(rows_of(add_row_numbers(sorted_df, "no"))) == {
        k: i for i, k in enumerate(keys, 1)
    }


@pytest.mark.parametrize("num_slices", [1, 7, 60])
def test_collapse_runs_merges_runs_across_slices(spark, num_slices):
    rng = random.Random(num_slices)
    rows, expected = [], []
    for key, run_count in enumerate([1, 40, 2, 3, 15, 1]):
        lengths = rng.choices([1, 2, 25], weights=[6, 3, 1], k=run_count)
        values = [
            v for length in lengths for v in [rng.choice(["a", "b", None])] * length
        ]
        rows += [(key, time, value) for time, value in enumerate(values)]
        starts = [
            next(run) for _, run in groupby(enumerate(values), key=lambda pair: pair[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        runs = [
            (*start, end) for start, end in zip(starts, ends, strict=True) if start[1]
        ]
        expected += [
            (key, time, v, run_no, end) for run_no, (time, v, end) in enumerate(runs, 1)
        ]
    df = spark.createDataFrame(rows, "key int, time int, value string")
    assert_same_rows(
        rows_of(collapse_runs(df, "key", ["time"], "value", num_slices)), expected
    )


@pytest.fixture
def baskets():
    rng = random.Random(3)
    sizes = [0, 1, 2, 3, 4, 5, 11] * 6
    return Counter(
        tuple(sorted(rng.sample("abcdefghijklmn", size))) for size in sizes
    ) + Counter({("a", "b", "rare", "rarer", "rarest"): 1, ("x", "y", "z", "zz"): 9})


def make_baskets_df(spark, baskets):
    return spark.createDataFrame(list(baskets.items()), "items array<string>, n bigint")


def count_itemsets(baskets, sizes):
    rows = list(baskets.elements())
    return Counter(
        subset for row in rows for size in sizes for subset in combinations(row, size)
    )


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_on_long_chains_hubs_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(-150, 150)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((2**62, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)),
        (5000, 5000),
    ]
    neighbours, expected = build_adjacency(edges), {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in expected:
                expected[node] = start
                frontier += neighbours[node]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert_same_rows(
        rows_of(connected_components(edges_df, edges_per_task)), expected.items()
    )


def test_connected_components_uses_salted_join_for_hub_on_chain(
    spark, at_scale, monkeypatch
):
    force_shuffle_joins(monkeypatch)
    salted_join_spy = Mock(wraps=joins.salted_join)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    edges = [
        *((node, node + 1) for node in range(50)),
        *((50, leaf) for leaf in range(51, 400)),
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "src int, dst int"), 100
    )
    assert_same_rows(rows_of(labels_df), [(node, 0) for node in range(400)])
    assert salted_join_spy.called


@pytest.mark.parametrize("edges_per_task", [4, 1000])
def test_pagerank_is_unchanged_when_hubs_are_split(spark, edges_per_task):
    edges = [*((0, leaf) for leaf in range(1, 30)), (1, 2), (2, 1), (2, 3), (40, 41)]
    neighbours = build_adjacency(edges)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(6):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    edges_df = spark.createDataFrame([*edges, (50, 50), (3, None)], "src int, dst int")
    ranks_df = pagerank(edges_df, iterations=6, edges_per_task=edges_per_task)
    assert_same_rows(
        rows_of(ranks_df), [(n, len(neighbours[n]), scores[n]) for n in scores]
    )


def test_transitive_closure_handles_long_chains_and_cycles(spark):
    edges = [*((node, node + 1) for node in range(40)), (50, 51), (51, 50)]
    expected = [*combinations(range(41), 2), (50, 50), (50, 51), (51, 50), (51, 51)]
    closure_df = transitive_closure(spark.createDataFrame(edges, "src int, dst int"))
    assert_same_rows(rows_of(closure_df), expected)
