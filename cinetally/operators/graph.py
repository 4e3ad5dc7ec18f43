"""Graph algorithms over an edge list with ``src`` and ``dst`` columns."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    xxhash64,
)

from cinetally.operators.arrow import Batches, map_batches
from cinetally.operators.joins import ROWS_PER_TASK, lookup_join
from cinetally.sources.scratch import checkpoint

# Periodic checkpoints keep query plans short and limit recomputation after an executor failure.
_ITERATIONS_PER_CHECKPOINT = 5
# Smaller partitions cost more in extra iterations than they gain in parallelism.
_MIN_EDGES_PER_TASK = 25_000


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``src``, ``dst`` pair connected by a path of one or more edges.

    Each iteration doubles the maximum path length, and cycles need no special handling. The result
    holds all reachable pairs, so this suits hierarchies rather than large, well-connected graphs.
    """
    closure = checkpoint(edges.select("src", "dst").distinct())
    previous_count, current_count = 0, closure.count()
    while current_count > previous_count:
        extended_paths = closure.toDF("src", "via").join(
            closure.toDF("via", "dst"), "via"
        )
        closure = checkpoint(
            closure.union(extended_paths.select("src", "dst")).distinct()
        )
        previous_count = current_count
        current_count = closure.count()
    return closure


def connected_components(
    edges: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest id in its ``component``.

    Node ids must be integers. Each iteration runs union-find within every partition. A node that
    appears in several partitions links their local components, and those links form the contracted
    graph for the next iteration. Long chains take a logarithmic number of iterations. The edges of
    a high-degree node are partitioned like any others, so no task holds much more than
    ``edges_per_task`` edges.
    """
    edges = checkpoint(
        edges.select(col("src").cast("bigint"), col("dst").cast("bigint"))
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    label_levels = []
    while edge_count := edges.count():
        useful_parallelism = min(parallelism, edge_count // _MIN_EDGES_PER_TASK)
        num_partitions = max(math.ceil(edge_count / edges_per_task), useful_parallelism)
        groups = _local_components(edges, num_partitions, seed=len(label_levels))
        # A node has at most one row per task in this window.
        min_group = F.min("group").over(Window.partitionBy("node"))
        groups = checkpoint(groups.withColumn("component", min_group).distinct())
        is_link = col("group") != col("component")
        label_levels.append(groups.filter(~is_link).select("node", "component"))
        links = groups.filter(is_link).select("group", "component").distinct()
        edges = checkpoint(links.toDF("src", "dst"))

    labels = label_levels.pop() if label_levels else edges.toDF("node", "component")
    for level_labels in reversed(label_levels):
        # All neighbours of a high-degree node share a label, so this join key can be skewed.
        label_mapping = labels.toDF("component", "merged_into")
        merged = lookup_join(level_labels, label_mapping, ["component"], how="left")
        component = coalesce("merged_into", "component").alias("component")
        labels = checkpoint(merged.select("node", component))
    return labels


def _local_components(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Label each ``node`` with ``group``, the smallest node it reaches within each partition."""
    # Partition by the smaller endpoint hash, reseeded each iteration, to co-locate adjacent edges.
    min_hash = least(xxhash64(lit(seed), "src"), xxhash64(lit(seed), "dst"))
    partitioned = edges.repartitionByRange(num_partitions, min_hash, "src", "dst")
    return map_batches(partitioned, _union_find, "node bigint, group bigint")


def _union_find(batches: Batches) -> Batches:
    """Run vectorized union-find, linking each edge's larger root to the smaller until stable."""
    edge_arrays = [np.stack([batch["src"], batch["dst"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.hstack(edge_arrays).ravel(), return_inverse=True
    )
    left, right = endpoint_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    yield pa.record_batch({"node": nodes, "group": nodes[parent]})


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``node`` in an undirected graph.

    Self-loops and duplicate edges are ignored, and the scores sum to 1. Adjacency lists are built
    once, so iterations only aggregate scores. A node with more than ``edges_per_task`` neighbours
    has its edges sharded across several tasks.
    """
    unique_edges = (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("low"), greatest("src", "dst").alias("high"))
        .distinct()
    )
    both_directions = stack(lit(2), "low", "high", "high", "low").alias(
        "node", "neighbour"
    )
    arcs = checkpoint(unique_edges).select(both_directions)
    degrees = checkpoint(arcs.groupBy("node").agg(count("*").alias("degree")))
    graph_stats = degrees.agg(count("*"), F.sum("degree"), F.max("degree"))
    node_count, arc_count, max_degree = graph_stats.first()
    scores = degrees.withColumn("score", lit(1 / max(node_count, 1)))
    if node_count == 0:
        return scores

    num_shards = ceil(col("degree") / edges_per_task)
    keys = ["node", "shard"] if max_degree > edges_per_task else ["node"]
    if "shard" in keys:
        arcs = lookup_join(arcs, degrees, ["node"], "degree")
        arcs = arcs.withColumn("shard", pmod(xxhash64("neighbour"), num_shards) + 1)
    neighbour_lists = arcs.groupBy(*keys).agg(
        collect_list("neighbour").alias("neighbours")
    )
    with _persist_for_joins(
        neighbour_lists, full_tasks=arc_count / edges_per_task
    ) as adjacency:
        for iteration in range(1, iterations + 1):
            if "shard" in keys:
                scores = scores.withColumn(
                    "shard", explode(sequence(lit(1), num_shards))
                )
            contributions = scores.select(
                *keys, (col("score") / col("degree")).alias("share")
            )
            # Each neighbour sends one contribution, so counting them recovers the degree.
            scores = (
                adjacency.join(contributions.hint("merge"), keys)
                .select(explode("neighbours").alias("node"), "share")
                .groupBy("node")
                .agg(
                    count("*").alias("degree"),
                    ((1 - damping) / node_count + damping * F.sum("share")).alias(
                        "score"
                    ),
                )
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores


@contextmanager
def _persist_for_joins(grouped: DataFrame, full_tasks: float) -> Iterator[DataFrame]:
    """Cache or checkpoint a grouped DataFrame for repeated joins on its grouping keys.

    ``full_tasks`` is the number of tasks the data would fill. Caching preserves partitioning, which
    avoids further shuffles, and lost partitions are recomputed from the materialized source. But
    it also pins every join to ``spark.sql.shuffle.partitions``. If those partitions would be nearly
    empty, the data is checkpointed instead so that Spark can coalesce them.
    """
    shuffle_partitions = int(
        grouped.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if full_tasks < shuffle_partitions / 10:
        yield checkpoint(grouped)
        return
    try:
        grouped.persist().count()
        yield grouped
    finally:
        grouped.unpersist()
