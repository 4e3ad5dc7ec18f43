"""Topic modeling on title words.

A topic is a group of strongly associated words. Topics are found by symmetric non-negative matrix
factorization of the word graph (Kuang, Ding and Park, 2012), using alternating least squares. Word
weights are kept in a DataFrame, and each iteration joins it to the edges and aggregates. Only a
topic-by-topic matrix is collected to the driver. Unlike LDA on the titles themselves, this handles
two-word titles and needs no repeated scans of the catalog.

Edges far outnumber words, so they are partitioned once and never reshuffled. The weights of
high-degree words are broadcast, and only partial sums over low-degree words are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from cinetally.models.word_network import distinct_titles, word_ties
from cinetally.operators.arrow import Batches, map_batches
from cinetally.operators.counts import count_by
from cinetally.operators.joins import ROWS_PER_TASK, broadcast_cutoff, lookup_join
from cinetally.operators.ranking import top_k_per_group
from cinetally.operators.terms import word_occurrences
from cinetally.sources.scratch import checkpoint, checkpoint_by

_COORDINATE_SWEEPS = 5
_MIN_EDGES_PER_TASK = 50_000
_RIDGE = 1e-3
_EPSILON = 1e-300


def compute_movie_topics(
    movies: DataFrame,
    topic_count: int = 20,
    leading_words: int = 8,
    min_share: float = 0.1,
    passes: int = 12,
) -> DataFrame:
    """Return each movie's topics: ``topic_no``, its ``share`` of the title, and ``topic_words``.

    A movie's topic mixture is the sum of its word weights, normalized to 1. It gets one row for its
    dominant topic and one for every other topic with at least ``min_share``. If none of its words
    has an edge, it falls back to the mixture of the whole vocabulary. Only movies without title
    words get a single row of nulls.
    """
    weights = fit_word_weights(word_ties(distinct_titles(movies)), topic_count, passes)
    global_mixture = weights.agg(_sum_per_topic(topic_count)).first()[0]
    global_mixture = [max(weight or 0.0, _EPSILON) for weight in global_mixture]

    mixture = when(array_max("mix") > 0, col("mix")).otherwise(lit(global_mixture))
    total_weight = aggregate("mix", lit(0.0), lambda acc, weight: acc + weight)
    is_dominant = col("topic_no") == array_position("mix", array_max("mix")) - 1
    shares = (
        _sum_title_weights(movies, weights, topic_count)
        .select("movie_id", col("weights").alias("mix"))
        .withColumn("mix", mixture)
        .withColumn("in_all", total_weight)
        .select("*", posexplode("mix").alias("topic_no", "weight"))
        .withColumn("share", col("weight") / col("in_all"))
        .filter((col("share") >= min_share) | is_dominant)
        .select("movie_id", "topic_no", "share")
    )
    movie_topics = movies.select("movie_id").distinct().join(shares, "movie_id", "left")
    labels = lit(_get_topic_labels(weights, topic_count, leading_words))
    return movie_topics.withColumn("topic_words", get(labels, col("topic_no")))


def fit_word_weights(edges: DataFrame, topic_count: int, passes: int) -> DataFrame:
    """Return a checkpointed table of ``word``, ``degree`` and non-negative topic ``weights``.

    Only words with an edge are included. The dot product of two words' weights approximates their
    edge strength. Weights are initialized from word hashes, so the result is reproducible.
    """
    edges = checkpoint(edges)
    edge_count = edges.count()
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        edge_count // ROWS_PER_TASK, min(edge_count // _MIN_EDGES_PER_TASK + 1, cores)
    )
    # Each word gets a self-loop with the strength of its strongest edge.
    degree = (count("*") + 1).alias("degree")
    self_loop = F.max("strength").alias("own_tie")
    words = checkpoint_by(
        edges.groupBy("word").agg(degree, self_loop), "word", num_partitions
    )
    weights = words.withColumn("weights", _start(topic_count))
    cutoff = broadcast_cutoff(weights, "degree")
    if not cutoff:
        return _fit_weights_broadcast(edges, topic_count, passes)

    common_edges, rare_edges = _split_edges_by_degree(
        edges, _split_weights_by_degree(weights, cutoff)[0]
    )
    common_edges = checkpoint_by(common_edges, "word", num_partitions)
    rare_edges = checkpoint_by(rare_edges, "other", num_partitions)
    weighted_sum = _sum_per_topic(topic_count, "strength")
    for _ in range(passes):
        common, rare = _split_weights_by_degree(weights, cutoff)
        common_contribs = common_edges.join(broadcast(common), "other").drop("other")
        rare_contribs = (
            rare_edges.join(rare.hint("merge"), "other")
            .groupBy("word")
            .agg(weighted_sum)
        )
        # All three inputs are co-partitioned by word, so the aggregation needs no shuffle.
        neighbor_sums = (
            weights.withColumn("strength", col("own_tie"))
            .unionByName(common_contribs, allowMissingColumns=True)
            .unionByName(
                rare_contribs.withColumn("strength", lit(1.0)), allowMissingColumns=True
            )
            .groupBy("word")
            .agg(
                F.max("degree").alias("degree"),
                F.max("own_tie").alias("own_tie"),
                weighted_sum,
            )
        )
        weights = checkpoint_by(
            _update_weights(neighbor_sums, weights, topic_count), "word", num_partitions
        )
    return weights.drop("own_tie")


def _fit_weights_broadcast(
    edges: DataFrame, topic_count: int, passes: int
) -> DataFrame:
    """Run the same ALS iterations for a vocabulary small enough to broadcast all its weights."""
    self_loops = edges.groupBy("word", col("word").alias("other")).agg(
        F.max("strength")
    )
    edges = checkpoint(edges.union(self_loops).hint("rebalance", "word"))
    degree = count("*").alias("degree")
    weighted_sum = _sum_per_topic(topic_count, "strength")
    words = edges.groupBy("word").agg(degree)
    weights = checkpoint(words.withColumn("weights", _start(topic_count)))
    for _ in range(passes):
        neighbor_weights = broadcast(weights.withColumnRenamed("word", "other"))
        neighbor_sums = (
            edges.join(neighbor_weights, "other")
            .groupBy("word")
            .agg(degree, weighted_sum)
        )
        weights = checkpoint(_update_weights(neighbor_sums, weights, topic_count))
    return weights


def _start(topic_count: int) -> Column:
    init_exprs = [
        f"pow(xxhash64({topic}, word) / pow(2, 63), 8)" for topic in range(topic_count)
    ]
    return expr(f"array({', '.join(init_exprs)})")


def _update_weights(
    neighbor_sums: DataFrame, weights: DataFrame, topic_count: int
) -> DataFrame:
    """Return ``neighbor_sums`` with each word's sums replaced by its updated weights."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in neighbor_sums.dtypes)
    return map_batches(
        neighbor_sums, _solve_nnls, schema, gram=_gram_matrix(weights, topic_count)
    )


def _split_weights_by_degree(
    weights: DataFrame, cutoff: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``weights``, keyed by ``other``, into words above the degree cutoff and the rest."""
    is_common = col("degree") > cutoff
    columns = [col("word").alias("other"), "weights"]
    return weights.filter(is_common).select(columns), weights.filter(~is_common).select(
        columns
    )


def _split_edges_by_degree(
    edges: DataFrame, common: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``edges`` into those whose ``other`` is a common word and the rest."""
    common_words = broadcast(common.select("other"))
    return edges.join(common_words, "other", "left_semi"), edges.join(
        common_words, "other", "left_anti"
    )


def _sum_title_weights(
    movies: DataFrame, weights: DataFrame, topic_count: int
) -> DataFrame:
    """Sum the word ``weights`` for each ``movie_id`` that has title words."""
    term_counts = count_by(word_occurrences(movies), "movie_id", "word")
    common, rare = _split_weights_by_degree(
        weights, broadcast_cutoff(weights, "degree")
    )
    common_terms, rare_terms = _split_edges_by_degree(
        term_counts.withColumnRenamed("word", "other"), common
    )
    # Repartition by movie before the join, since rows are much narrower without the weight arrays.
    # An explicit partition count keeps AQE from coalescing based on that smaller pre-join size.
    num_partitions = int(movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common_terms = common_terms.repartition(num_partitions, "movie_id").join(
        broadcast(common), "other"
    )
    rare_terms = lookup_join(rare_terms, rare, ["other"], how="left")
    weighted_sum = _sum_per_topic(topic_count, "n")
    common_sums, rare_sums = (
        df.groupBy("movie_id").agg(weighted_sum) for df in (common_terms, rare_terms)
    )
    joined = common_sums.hint("merge").join(
        rare_sums.toDF("movie_id", "more"), "movie_id", "full"
    )
    sums = (
        f"coalesce(weights[{i}], 0) + coalesce(more[{i}], 0)"
        for i in range(topic_count)
    )
    return joined.selectExpr("movie_id", f"array({', '.join(sums)}) AS weights")


def _sum_per_topic(topic_count: int, factor: str = "1") -> Column:
    sums = ", ".join(
        f"sum(weights[{topic}] * {factor})" for topic in range(topic_count)
    )
    return expr(f"array({sums})").alias("weights")


def _get_topic_labels(
    weights: DataFrame, topic_count: int, num_words: int
) -> list[str]:
    """Return one label per topic, made of its ``num_words`` highest-weighted words."""
    entries = weights.select("word", posexplode("weights").alias("theme", "weight"))
    entries = entries.filter(col("weight") > 0)
    top_words = top_k_per_group(
        entries, ["theme"], [desc("weight"), "word"], num_words, "place"
    )
    rows = sorted(top_words.collect(), key=lambda row: row.place)
    return [
        " ".join(row.word for row in rows if row.theme == i) for i in range(topic_count)
    ]


def _gram_matrix(weights: DataFrame, topic_count: int) -> np.ndarray:
    """Compute the topic-by-topic Gram matrix ``W.T @ W`` of the word weights."""
    products = map_batches(
        weights.select("weights"), _partial_gram_matrices, "cell bigint, product double"
    )
    gram = np.zeros((topic_count, topic_count))
    for cell, product in products.groupBy("cell").sum("product").collect():
        gram.flat[cell] = product
    return gram


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["weights"].flatten()).reshape(len(batch), -1)


def _partial_gram_matrices(batches: Batches) -> Batches:
    for weights in map(_batch_to_matrix, filter(len, batches)):
        products = (weights.T @ weights).ravel()
        yield pa.record_batch({"cell": np.arange(len(products)), "product": products})


def _solve_nnls(batches: Batches, gram: np.ndarray) -> Batches:
    """Fit each word's weights to its weighted neighbor sums by non-negative least squares."""
    norms = np.sqrt(np.diag(gram)) + _EPSILON
    cosines = gram / norms / norms[:, None]
    inverse = np.linalg.inv(cosines + _RIDGE * np.eye(len(gram)))
    for batch in filter(len, batches):
        rhs = _batch_to_matrix(batch) / norms
        fitted = np.maximum(rhs @ inverse, 0)
        for topic in list(range(len(gram))) * _COORDINATE_SWEEPS:
            step = rhs[:, topic] - fitted @ cosines[:, topic]
            fitted[:, topic] = np.maximum(fitted[:, topic] + step, 0)
        weights = pa.FixedSizeListArray.from_arrays(fitted.ravel(), len(gram))
        field_index = batch.schema.get_field_index("weights")
        yield batch.set_column(
            field_index, "weights", weights.cast(pa.list_(pa.float64()))
        )
