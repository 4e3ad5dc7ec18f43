"""Profiling of large exports with sketches and histograms, in one scan and without a word shuffle.

All functions that take raw lines skip the malformed ones.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    posexplode_outer,
    spark_partition_id,
    when,
)

from cinetally.functions.words import words
from cinetally.operators.counts import count_by
from cinetally.operators.ingest import parse_catalog
from cinetally.operators.ranking import with_percentiles
from cinetally.operators.terms import word_occurrences

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
LENGTH_PERCENTILES = {"p05": 5, "p50": 50, "p95": 95, "p99": 99}

# Number of scan task sketches combined by each intermediate merge task before the final merge.
_SKETCHES_PER_MERGE = 512


def build_provider_sketches(lines: DataFrame) -> DataFrame:
    """Compute each provider's line count and HyperLogLog sketches of title words and movie ids."""
    tokens = parse_catalog(lines, strict=False).select(
        "provider",
        "movie_id",
        posexplode_outer(words(col("title"))).alias("place", "word"),
    )
    first_token_id = when(coalesce("place", lit(0)) == 0, col("movie_id"))
    return tokens.groupBy("provider").agg(
        count(first_token_id).alias("line_count"),
        hll_sketch_agg("word", HLL_PRECISION).alias("word_sketch"),
        hll_sketch_agg(first_token_id, HLL_PRECISION).alias("id_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word and id counts per ``provider`` and across ``all`` providers.

    ``sketches`` comes from :func:`build_provider_sketches` and may contain multiple rows per
    provider, such as one per export.
    """
    estimates = [
        coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
        hll_sketch_estimate(hll_union_agg("word_sketch", True)).alias("distinct_words"),
        hll_sketch_estimate(hll_union_agg("id_sketch", True)).alias("distinct_ids"),
    ]
    per_provider = sketches.groupBy("provider").agg(*estimates)
    overall = sketches.agg(*estimates).select(lit("all"), lit(None), "*")
    return per_provider.select(lit("provider").alias("scope"), "*").union(overall)


def find_heavy_hitters(lines: DataFrame, share: float = 0.002) -> DataFrame:
    """Find words that account for more than ``share`` of all title words, using bounded memory.

    Regardless of input order, every such word is returned and none below half that share.
    The error in ``estimated_n`` is at most ``share * total_n / 8``.
    """
    # A frequent-items sketch tracking m words has an error of at most 3.5 / m of all occurrences.
    max_items_tracked = lit(math.ceil(3.5 / (share / 8)))
    max_results = lit(math.ceil(2 / share))
    occurrences = word_occurrences(parse_catalog(lines, strict=False))
    merged = (
        occurrences.withColumn(
            "batch", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("batch")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("word"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("n"),
        )
        # Grouping by a constant yields no row for empty input, where there is nothing to combine.
        .groupBy(lit(True))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("n").alias("total_n"),
        )
    )
    top_words = call_function("approx_top_k_estimate", col("sketch"), max_results)
    estimates = merged.select(inline(top_words).alias("word", "estimated_n"), "total_n")
    return estimates.filter(col("estimated_n") > 0.75 * share * col("total_n"))


def compute_title_length_percentiles(lines: DataFrame) -> DataFrame:
    """Compute title length percentiles per provider to detect truncated titles and pasted text.

    Lengths are small integers, so a histogram is exact and as compact as a quantile sketch.
    """
    movies = parse_catalog(lines, strict=False)
    histogram = count_by(movies, "provider", length("title").alias("length"))
    return (
        with_percentiles(histogram, "provider", "length", LENGTH_PERCENTILES)
        .groupBy("provider")
        .agg(
            F.sum("n").alias("line_count"),
            F.max("length").alias("max_length"),
            *[F.min(name).alias(name) for name in LENGTH_PERCENTILES],
        )
    )
