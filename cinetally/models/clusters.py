"""K-means clustering of the catalog on its most frequent genres and title words.

There are far fewer distinct feature vectors than movies, so k-means runs on the deduplicated
vectors, weighted by movie count.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
)

from cinetally.operators.counts import count_by, sum_by
from cinetally.operators.features import extract_movie_features
from cinetally.operators.joins import lookup_join
from cinetally.sources.scratch import checkpoint
from cinetally.sources.tables import repartition_if_small


def cluster_movies(
    movies: DataFrame, k: int = 12, num_features: int = 100, seed: int = 1
) -> DataFrame:
    """Return each ``movie_id`` with its ``cluster_no`` and ``squared_distance`` to the centroid.

    Each movie is encoded as a binary vector over the ``num_features`` most frequent features.
    """
    vectors = checkpoint(_build_feature_vectors(movies, num_features))
    distinct_vectors = checkpoint(count_by(vectors, "ones"))
    assignments = checkpoint(_assign_clusters(distinct_vectors, k, num_features, seed))
    distances = checkpoint(_with_distances(assignments))
    clustered = lookup_join(vectors, distances, ["ones"], "n")
    return clustered.select("movie_id", "cluster_no", "squared_distance")


def _build_feature_vectors(movies: DataFrame, num_features: int) -> DataFrame:
    """Return each ``movie_id`` with ``ones``, the sorted nonzero indices of its binary vector."""
    features = checkpoint(extract_movie_features(movies))
    order_by = [desc("n"), "feature"]
    top_features = count_by(features, "feature").orderBy(*order_by).limit(num_features)
    indices = top_features.select(
        "feature", row_number().over(Window.orderBy(*order_by)).alias("place")
    )
    return (
        features.join(broadcast(indices), "feature")
        .select("movie_id", "place")
        .union(movies.select("movie_id", lit(None)))
        .groupBy("movie_id")
        .agg(sort_array(collect_list("place")).alias("ones"))
    )


def _assign_clusters(
    vectors: DataFrame, k: int, num_features: int, seed: int
) -> DataFrame:
    if vectors.count() <= k:
        return vectors.withColumn(
            "cluster_no", row_number().over(Window.orderBy("ones")) - 1
        )
    flags = ", ".join(
        f"array_contains(ones, {index})" for index in range(1, num_features + 1)
    )
    dense = expr(f"array({flags})").cast("array<double>")
    points = checkpoint(
        repartition_if_small(vectors).withColumn("features", array_to_vector(dense))
    )
    model = KMeans(k=k, seed=seed, weightCol="n", predictionCol="cluster_no").fit(
        points
    )
    return model.transform(points).drop("features")


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Add each vector's squared distance to its centroid.

    Centroids are recomputed exactly, because k-means stops just short of full convergence.
    """
    sizes = sum_by(assignments, "cluster_no").withColumnRenamed("n", "size")
    nonzero_entries = assignments.select(
        "cluster_no", explode("ones").alias("place"), "n"
    )
    mean = col("n") / col("size")
    # One row per cluster.
    centroids = (
        sum_by(nonzero_entries, "cluster_no", "place")
        .join(broadcast(sizes), "cluster_no")
        .groupBy("cluster_no")
        .agg(
            map_from_entries(collect_list(struct("place", mean))).alias("mean"),
            F.sum(mean * mean).alias("from_origin"),
        )
    )
    # Flipping a 0 to a 1 changes that dimension's squared error from m * m to (1 - m) * (1 - m).
    distance = aggregate(
        "ones",
        coalesce("from_origin", lit(0.0)),
        lambda acc, index: acc + 1 - 2 * col("mean")[index],
    )
    return assignments.join(broadcast(centroids), "cluster_no", "left").select(
        *assignments.columns, greatest(distance, lit(0.0)).alias("squared_distance")
    )
