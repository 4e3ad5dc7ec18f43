"""Comparisons between catalog exports and between providers.

All functions take raw export lines and skip the malformed ones.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    greatest,
    lit,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from cinetally.functions.lines import parse_movie_id
from cinetally.operators.baskets import jaccard, pair_counts
from cinetally.operators.changes import RECORD_COLUMNS
from cinetally.operators.counts import (
    DEFAULT_THRESHOLD,
    count_by,
    is_listed,
    explode_report_entries,
)
from cinetally.operators.ingest import filter_well_formed, parse_catalog, parse_movies
from cinetally.operators.joins import ROWS_PER_TASK, lookup_join
from cinetally.sources.scratch import checkpoint


def diff_exports(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` movie ids, flagging the changed fields.

    The first pass shuffles only ids and 64-bit line hashes. This resolves ids that appear in only
    one export or whose lines are all identical, so only the remaining ids need to be parsed.
    """
    lines = filter_well_formed(_union_exports(old_lines, new_lines))
    lines = lines.withColumn("movie_id", parse_movie_id(col("value")))
    is_new = col("is_new")
    line_hash = xxhash64("value")
    status = (
        when(bool_and(is_new), "added")
        .when(~bool_or(is_new), "removed")
        .when(F.min(line_hash) != F.max(line_hash), "changed")
    )
    id_stats = lines.groupBy("movie_id").agg(
        status.alias("status"),
        count_if(~is_new).alias("old_lines"),
        count_if(is_new).alias("new_lines"),
    )
    line_count = col("old_lines") + col("new_lines")
    is_candidate = col("status") == "changed"
    is_hot_key = line_count > ROWS_PER_TASK
    id_stats = checkpoint(id_stats.filter(col("status").isNotNull() | is_hot_key))
    # Include every hot key: the join can only spread a skewed id across tasks if it is listed here.
    key_counts = id_stats.filter(is_candidate | is_hot_key).select(
        "movie_id", line_count.alias("n")
    )
    candidates = lookup_join(lines, key_counts, ["movie_id"], "n", "left_semi").drop(
        "movie_id"
    )
    changed = id_stats.filter(is_candidate).join(
        _find_changed_fields(parse_movies(candidates)), "movie_id"
    )
    return changed.unionByName(id_stats.filter(~is_candidate), allowMissingColumns=True)


def compare_reports(
    old_lines: DataFrame, new_lines: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return old and new counts and shares for every key listed in either export's reports."""
    movies = parse_catalog(_union_exports(old_lines, new_lines), strict=False)
    entries = explode_report_entries(movies, keep=["is_new"])
    counts = checkpoint(_count_old_and_new(entries, "report", "report_key"))
    # One row per report, so this is safe to broadcast.
    totals = counts.groupBy("report").agg(
        F.sum("old_n").alias("old_total"), F.sum("new_n").alias("new_total")
    )
    return (
        counts.filter(is_listed(greatest("old_n", "new_n"), threshold))
        .join(broadcast(totals), "report")
        .select(
            *counts.columns,
            (col("new_n") - col("old_n")).alias("delta"),
            try_divide("old_n", "old_total").alias("old_share"),
            try_divide("new_n", "new_total").alias("new_share"),
        )
    )


def compute_provider_overlap(lines: DataFrame) -> DataFrame:
    """Compute id counts and Jaccard similarity for each pair of providers that share movie ids."""
    movies = parse_catalog(lines.filter(col("provider").isNotNull()), strict=False)
    # collect_set deduplicates providers, regardless of how many lines repeat the id.
    providers = sort_array(collect_set("provider")).alias("items")
    baskets = checkpoint(count_by(movies.groupBy("movie_id").agg(providers), "items"))
    overlap = pair_counts(baskets).withColumn("jaccard", jaccard())
    return overlap.toDF(
        "provider_a", "provider_b", "shared_ids", "ids_a", "ids_b", "jaccard"
    )


def _union_exports(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Union the lines of both exports, with an ``is_new`` flag identifying the source."""
    tagged_old = old_lines.select("value", lit(False).alias("is_new"))
    return tagged_old.union(new_lines.select("value", lit(True).alias("is_new")))


def _count_old_and_new(df: DataFrame, *keys: str) -> DataFrame:
    is_new = col("is_new")
    return df.groupBy(*keys).agg(
        count_if(~is_new).alias("old_n"), count_if(is_new).alias("new_n")
    )


def _find_changed_fields(movies: DataFrame) -> DataFrame:
    """Return ids whose record sets differ between the exports, with a change flag per field.

    An id can appear on many lines, so the sets are never collected. They differ if and only if
    some record or field value occurs in only one export.
    """
    grouping_sets = [
        ["movie_id", *RECORD_COLUMNS],
        *(["movie_id", name] for name in RECORD_COLUMNS),
    ]
    symmetric_diff = (
        movies.groupingSets(grouping_sets, "movie_id", *RECORD_COLUMNS)
        .agg((F.min("is_new") == F.max("is_new")).alias("one_sided"))
        .filter("one_sided")
    )

    def build_change_flag(name: str) -> Column:
        # Parsed fields are never null, so the non-null field identifies the row's grouping set.
        null_checks = [col(other).isNull() for other in RECORD_COLUMNS if other != name]
        return bool_or(reduce(and_, null_checks)).alias(f"{name}_changed")

    return symmetric_diff.groupBy("movie_id").agg(
        *map(build_change_flag, RECORD_COLUMNS)
    )
