"""Detection of duplicate listings, remakes and sequels by title and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from cinetally.functions.evaluation import prevent_pushdown
from cinetally.functions.periods import known_year
from cinetally.functions.titles import (
    alternate_title,
    display_title,
    is_sequel,
    extract_sequel_base,
    extract_sequel_number,
    title_key,
    split_title_aliases,
    strip_leading_article,
)
from cinetally.operators.changes import RECORD_COLUMNS
from cinetally.operators.graph import connected_components
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import first_per_group
from cinetally.sources.scratch import checkpoint


def clean_titles(movies: DataFrame) -> DataFrame:
    """Parse each catalog-style title into display, sort and alternate titles."""
    return movies.withColumn("display_title", display_title(col("title"))).select(
        "movie_id",
        "title",
        "display_title",
        strip_leading_article(col("display_title")).alias("sort_title"),
        alternate_title(col("title")).alias("alternate_title"),
    )


def find_duplicate_listings(movies: DataFrame) -> DataFrame:
    """Find titles listed under multiple ids in the same year. ``keep_id`` is the smallest id."""
    key_cols = ["title_key", "year"]
    # Grouping sets yield one row per id and one per spelling. Two distinct counts would shuffle
    # a third set of rows.
    grouped = _with_match_keys(movies).groupingSets(
        [[*key_cols, "movie_id"], [*key_cols, "title"]], *key_cols, "movie_id", "title"
    )
    return (
        grouped.agg(count("*").alias("n"))
        .groupBy(*key_cols)
        .agg(
            F.min("movie_id").alias("keep_id"),
            count("movie_id").alias("id_count"),
            F.sum(when(col("title").isNotNull(), col("n"))).alias("row_count"),
            count("title").alias("spelling_count"),
        )
        .filter(col("id_count") > 1)
    )


def find_remakes(movies: DataFrame) -> DataFrame:
    """Return each later year in which a title is reused, with the gap since its previous release."""
    releases = (
        _with_match_keys(movies)
        .groupBy("title_key", "year")
        .agg(F.min("movie_id").alias("movie_id"))
    )
    # Each window partition holds at most one row per known year.
    title_window = Window.partitionBy("title_key").orderBy("year")
    previous_year = lag("year").over(title_window)
    return releases.withColumns(
        {
            "first_year": F.min("year").over(title_window),
            "previous_year": previous_year,
            "gap_years": col("year") - previous_year,
            "remake_no": row_number().over(title_window).cast("bigint") - 1,
        }
    ).filter(col("remake_no") > 0)


def find_sequel_series(movies: DataFrame) -> DataFrame:
    """Summarize each series of numbered sequels, with its original and count of missing sequels."""
    title = col("title")
    sequels = movies.filter(is_sequel(title)).select(
        extract_sequel_base(title).alias("base"),
        extract_sequel_number(title).alias("number"),
        known_year(col("year")).alias("year"),
        "movie_id",
    )
    distinct_number_count = bit_count(bit_or(expr("shiftleft(1, number)")))
    series = sequels.groupBy("base").agg(
        count_distinct("movie_id").alias("sequel_count"),
        F.max("number").alias("highest_no"),
        (F.max("number") - 1 - distinct_number_count).alias("missing_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    originals = movies.groupBy(title.alias("base")).agg(
        F.min("movie_id").alias("original_id")
    )
    return series.join(originals, "base", "left")


def cluster_by_alias(movies: DataFrame) -> DataFrame:
    """Cluster ids that are transitively connected by a shared main or alternate title and year.

    Each id gets its cluster's smallest id and size. Ids sharing a match key are linked to the
    smallest of them rather than pairwise, so the edge count grows linearly with the row count.
    """
    aliases = movies.select(
        "movie_id", "year", explode(split_title_aliases(col("title"))).alias("title")
    )
    key_cols = ["title_key", "year"]
    movie_keys = checkpoint(
        _with_match_keys(aliases).select(*key_cols, "movie_id").distinct()
    )
    shared_keys = checkpoint(
        movie_keys.groupBy(*key_cols)
        .agg(F.min("movie_id").alias("first_id"), count("*").alias("holder_count"))
        .filter(col("holder_count") > 1)
    )
    edges = (
        lookup_join(movie_keys, shared_keys, key_cols, "holder_count")
        .filter(col("movie_id") != col("first_id"))
        .select(col("movie_id").alias("src"), col("first_id").alias("dst"))
    )
    components = connected_components(edges).toDF("movie_id", "cluster_id")
    sizes = checkpoint(
        components.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    clustered = lookup_join(components, sizes, ["cluster_id"], "cluster_size")
    return (
        movies.select("movie_id")
        .distinct()
        .join(clustered, "movie_id", "left")
        .select(
            "movie_id",
            coalesce("cluster_id", "movie_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def merge_duplicate_films(movies: DataFrame) -> DataFrame:
    """Deduplicate each cluster from :func:`cluster_by_alias`, keeping its most frequent record.

    Records with a title take precedence, and ties go to the smallest id. ``id_count`` is the number
    of merged ids, and ``agreeing_rows`` is the number of rows matching the chosen record.
    """
    clusters = checkpoint(
        cluster_by_alias(movies).toDF("movie_id", "film_id", "id_count")
    )
    record_counts = (
        lookup_join(movies, clusters, ["movie_id"])
        .groupBy("film_id", "id_count", *RECORD_COLUMNS)
        .agg(count("*").alias("agreeing_rows"), F.min("movie_id").alias("first_id"))
    )
    order_by = [
        col("title").isNull(),
        desc("agreeing_rows"),
        "first_id",
        *RECORD_COLUMNS,
    ]
    return first_per_group(record_counts, ["film_id"], order_by).drop("first_id")


def _with_match_keys(movies: DataFrame) -> DataFrame:
    """Add a numeric ``year`` and a ``title_key``, dropping rows with an unknown year or empty key."""
    return (
        movies.withColumn("year", known_year(col("year")))
        .filter(col("year").isNotNull())
        .withColumn("title_key", prevent_pushdown(title_key(col("title"))))
        .filter(col("title_key") != "")
    )
