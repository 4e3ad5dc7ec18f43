"""Genre co-occurrence, association rules and hierarchy rollups.

Unlike the genre report, these analyses count a genre once per movie row, even if the row lists it
multiple times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    count,
    explode,
    lit,
    size,
    trim,
    when,
)

from cinetally.functions.genres import genre_set, join_genres
from cinetally.matching.genre_terms import compute_term_closure, with_nearest_term
from cinetally.operators.baskets import (
    basket_members,
    frequent_itemsets,
    jaccard,
    lift,
    pair_counts,
)
from cinetally.operators.counts import count_by, sum_by, total
from cinetally.sources.scratch import checkpoint


def build_genre_baskets(movies: DataFrame) -> DataFrame:
    """Return a checkpointed table of distinct genre sets (``items``) and their row counts (``n``).

    Genre lists have low cardinality, so the raw values are aggregated before they are normalized.
    """
    raw_counts = count_by(movies, "genres")
    return checkpoint(sum_by(raw_counts, genre_set(col("genres")).alias("items")))


def count_genre_combinations(movies: DataFrame) -> DataFrame:
    """Count rows per exact genre set, so that every movie belongs to exactly one group."""
    baskets = build_genre_baskets(movies)
    combination = join_genres(col("items")).alias("combination")
    counts = sum_by(
        baskets, combination, size("items").cast("bigint").alias("genre_count")
    )
    return counts.withColumn("share", col("n") / total(baskets))


def compute_genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, Jaccard similarity and lift for each genre pair."""
    baskets = build_genre_baskets(movies).filter(size("items") > 0)
    return (
        pair_counts(baskets)
        .withColumns({"jaccard": jaccard(), "lift": lift(total(baskets))})
        .withColumnsRenamed({"item_a": "genre_a", "item_b": "genre_b"})
    )


def mine_genre_rules(
    movies: DataFrame, min_support_one_in: int = 1000, min_confidence: float = 0.25
) -> DataFrame:
    """Mine association rules from ``antecedent`` genres to a ``consequent`` genre.

    A rule's genres must occur together in at least two rows, and in at least one of every
    ``min_support_one_in`` rows that have a genre.
    """
    baskets = build_genre_baskets(movies).filter(size("items") > 0)
    row_count = baskets.agg(F.sum("n")).first()[0] or 0
    min_count = max(2, (row_count + min_support_one_in - 1) // min_support_one_in)
    itemsets = frequent_itemsets(baskets, min_count)
    singletons = itemsets.filter(size("itemset") == 1).select(explode("itemset"), "n")
    confidence = col("n") / col("others_n")
    return (
        itemsets.withColumn("consequent", explode("itemset"))
        .withColumn("others", array_remove("itemset", col("consequent")))
        .join(itemsets.toDF("others", "others_n"), "others")
        .filter(confidence >= min_confidence)
        .join(singletons.toDF("consequent", "consequent_n"), "consequent")
        .select(
            join_genres(col("others")).alias("antecedent"),
            size("others").alias("antecedent_size"),
            "consequent",
            "n",
            confidence.alias("confidence"),
            (confidence * row_count / col("consequent_n")).alias("lift"),
        )
    )


def roll_up_genres(movies: DataFrame, terms: DataFrame) -> DataFrame:
    """Count rows per vocabulary term, both directly and including its descendant terms."""
    closure = compute_term_closure(terms)
    matches = (
        basket_members(build_genre_baskets(movies))
        .withColumnRenamed("item", "covered")
        .join(closure, "covered")
        .groupBy("term", "basket", "n")
        .agg(bool_or(col("covered") == col("term")).alias("is_direct"))
    )
    return (
        closure.groupBy("term")
        .agg(count("*").alias("covered_terms"))
        .join(_sum_direct_and_total(matches, "term"), "term", "left")
        .fillna(0, ["direct_n", "total_n"])
    )


def count_main_genres(movies: DataFrame, terms: DataFrame) -> DataFrame:
    """Count rows per main genre after normalizing each label to its root vocabulary term.

    Each label is stripped of padding and quotes, matched to a term within edit distance 1, and
    rolled up to its root term. ``total_n`` counts the rows that resolve to a main genre, and
    ``direct_n`` the subset that list it verbatim. Unmatched labels are ignored.
    """
    members = basket_members(build_genre_baskets(movies)).withColumn(
        "genre", trim("item", lit(' "'))
    )
    label_to_term = with_nearest_term(
        members.select("genre").distinct(), terms, max_distance=1
    )
    root_terms = terms.filter(col("broader").isNull())
    term_to_root = compute_term_closure(terms).join(root_terms, "term", "left_semi")
    label_to_root = label_to_term.withColumnRenamed("term", "covered").join(
        term_to_root, "covered"
    )
    matches = (
        members.join(label_to_root, "genre")
        .groupBy(col("term").alias("main_genre"), "basket", "n")
        .agg(bool_or(col("item") == col("term")).alias("is_direct"))
    )
    return _sum_direct_and_total(matches, "main_genre")


def _sum_direct_and_total(matches: DataFrame, key: str) -> DataFrame:
    direct_n = when(col("is_direct"), col("n")).otherwise(0)
    return matches.groupBy(key).agg(
        F.sum(direct_n).alias("direct_n"), F.sum("n").alias("total_n")
    )
