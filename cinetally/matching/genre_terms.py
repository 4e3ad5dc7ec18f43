"""Mapping of genre labels to the vocabulary, a small table of ``term`` and ``broader`` term."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    levenshtein,
    sequence,
    struct,
    when,
)

from cinetally.operators.graph import transitive_closure


def with_nearest_term(
    labels: DataFrame, terms: DataFrame, max_distance: int
) -> DataFrame:
    """Add the ``term`` nearest to each distinct row's ``genre``, and its edit ``distance``.

    Ties go to the smallest term, and both columns are null if no term is within ``max_distance``
    edits. Length is used as a blocking key, so only strings of similar length are compared.
    """
    length = F.length("term")
    candidate_lengths = explode(sequence(length - max_distance, length + max_distance))
    distance = levenshtein("genre", "term")
    match = when(distance <= max_distance, struct(distance.alias("distance"), "term"))
    return (
        labels.withColumn("length", F.length("genre"))
        .join(terms.select("term", candidate_lengths.alias("length")), "length", "left")
        .groupBy(*labels.columns)
        .agg(F.min(match).alias("best"))
        .select(*labels.columns, "best.term", "best.distance")
    )


def compute_term_closure(terms: DataFrame) -> DataFrame:
    """Return the reflexive transitive closure of the hierarchy as ``covered``, ``term`` pairs.

    Each ``covered`` term is paired with itself and all its ancestors. Chains may have any length,
    end in a value outside the vocabulary, or form a cycle, whose terms then all cover each other.
    """
    edges = terms.select(
        col("term").alias("src"), explode(array("term", "broader")).alias("dst")
    )
    closure = transitive_closure(edges.dropna()).toDF("covered", "term")
    return closure.join(terms, "term", "left_semi")
