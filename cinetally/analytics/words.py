"""Title word analytics by genre, time period and co-occurrence. Movie rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
)

from cinetally.analytics.genres import build_genre_baskets
from cinetally.functions.evaluation import prevent_pushdown
from cinetally.functions.genres import genre_set
from cinetally.functions.periods import to_decade, known_year
from cinetally.functions.words import distinct_words, words
from cinetally.operators.baskets import item_counts, lift, pair_counts
from cinetally.operators.counts import count_by, filter_counts_above, total, word_counts
from cinetally.operators.graph import pagerank
from cinetally.operators.joins import lookup_join
from cinetally.operators.ranking import top_k_per_group
from cinetally.operators.terms import word_occurrences
from cinetally.sources.scratch import checkpoint


def find_top_genre_words(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` title words per genre, with their ``share`` of the genre's words."""
    by_genre = movies.select(
        words(col("title")).alias("words"), genre_set(col("genres")).alias("genres")
    ).select("words", explode_outer("genres").alias("genre"))
    occurrences = by_genre.select(
        "genre", explode_outer("words").alias("word")
    ).dropna()
    counts = checkpoint(count_by(occurrences, "genre", "word"))
    totals = counts.groupBy("genre").agg(F.sum("n").alias("genre_n"))
    return (
        top_k_per_group(counts, ["genre"], [desc("n"), "word"], k, "word_rank")
        .join(totals, "genre")
        .select(
            "genre",
            "word",
            "n",
            "word_rank",
            (col("n") / col("genre_n")).alias("share"),
        )
    )


def find_distinctive_words(
    movies: DataFrame, k: int = 20, min_count: int = 3
) -> DataFrame:
    """Return the ``k`` most over-represented title words per genre, ranked by chi-square score.

    A word is counted once per row and must appear in at least ``min_count`` rows of the genre.
    """
    # Append a null genre to compute catalog-wide word counts in the same aggregation.
    genres_with_total = array_append(genre_set(col("genres")), lit(None).cast("string"))
    genre_words = (
        movies.select(
            distinct_words(col("title")).alias("words"),
            genres_with_total.alias("genres"),
        )
        .select("words", explode_outer("genres").alias("genre"))
        .select("genre", explode_outer("words").alias("word"))
        .filter(col("word").isNotNull())
    )
    counts = checkpoint(
        count_by(genre_words, "genre", "word").filter(col("n") >= min_count)
    )
    word_totals = counts.filter(col("genre").isNull()).select(
        "word", col("n").alias("word_n")
    )
    baskets = build_genre_baskets(movies)
    genre_totals = item_counts(baskets).toDF("genre", "genre_n")
    contingency = lookup_join(
        counts.dropna().join(word_totals, "word"), genre_totals, ["genre"], "genre_n"
    )

    # Use decimals: the products can overflow 64 bits, and the sign of their difference must be exact.
    total_n = col("rows")
    genre_n = col("genre_n")
    word_n = col("word_n")
    excess = _to_decimal(col("n")) * _to_decimal(total_n) - _to_decimal(
        genre_n
    ) * _to_decimal(word_n)
    marginal_product = (
        genre_n.cast("double") * word_n * (total_n - genre_n) * (total_n - word_n)
    )
    scored = (
        contingency.withColumn("rows", total(baskets))
        .withColumn("excess", excess.cast("double"))
        .filter(col("excess") > 0)
        .withColumn("score", total_n * col("excess") * col("excess") / marginal_product)
        .select("genre", "word", "n", "genre_n", "word_n", "score")
    )
    return top_k_per_group(scored, ["genre"], [desc("score"), "word"], k, "word_rank")


def find_trending_words(
    movies: DataFrame, k: int = 10, min_count: int = 3
) -> DataFrame:
    """Return the ``k`` words per decade whose frequency grew most since the previous decade.

    ``growth`` is normalized by the total word count of each decade.
    """
    titles = movies.select(to_decade(known_year(col("year"))).alias("decade"), "title")
    counts = checkpoint(count_by(word_occurrences(titles.dropna()), "decade", "word"))
    # At most 30 rows, so the totals are safe to broadcast.
    totals = counts.groupBy("decade").agg(F.sum("n").alias("total"))
    previous_totals = totals.select(
        (col("decade") + 10).alias("decade"), col("total").alias("previous_total")
    )
    previous_decade_window = (
        Window.partitionBy("word").orderBy("decade").rangeBetween(-10, -10)
    )
    candidates = counts.withColumn(
        "previous_n", coalesce(F.max("n").over(previous_decade_window), lit(0))
    ).filter(col("n") >= min_count)
    ratio = (col("n") + 1) / (col("previous_n") + 1)
    growth = ratio * col("previous_total") / col("total")
    return (
        top_k_per_group(candidates, ["decade"], [ratio.desc(), "word"], k, "word_rank")
        .join(broadcast(totals.join(previous_totals, "decade")), "decade")
        .select(
            "decade", "word", "n", "previous_n", growth.alias("growth"), "word_rank"
        )
    )


def compute_vocabulary_growth(movies: DataFrame) -> DataFrame:
    """Compute average title length and distinct, new and cumulative word counts per known year."""
    titles = movies.select(known_year(col("year")).alias("year"), "title")
    # Count movies by their single row at position 0 (null position if the title has no words).
    word_positions = titles.filter(col("year").isNotNull()).select(
        "year", posexplode_outer(words(col("title"))).alias("place", "word")
    )
    counts = word_positions.groupBy("year", "word").agg(
        F.count("word").alias("n"),
        count_if(coalesce("place", lit(0)) == 0).alias("movies"),
    )
    first_year = F.min("year").over(Window.partitionBy("word"))
    yearly_stats = (
        counts.withColumn(
            "is_new", col("word").isNotNull() & (col("year") == first_year)
        )
        .groupBy("year")
        .agg(
            F.sum("movies").alias("movie_count"),
            F.sum("n").alias("occurrences"),
            F.count("word").alias("distinct_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    return yearly_stats.select(
        "year",
        "movie_count",
        "occurrences",
        (col("occurrences") / col("movie_count")).alias("words_per_title"),
        "distinct_words",
        "new_words",
        F.sum("new_words").over(Window.orderBy("year")).alias("vocabulary"),
    )


def compute_threshold_curve(movies: DataFrame) -> DataFrame:
    """Compute how many words and occurrences the word report would retain at each threshold.

    The unpartitioned window has one row per distinct count. ``d`` distinct counts require at least
    ``d * d / 2`` occurrences, so it stays small even for large inputs.
    """
    histogram = (
        word_counts(movies, threshold=0)
        .groupBy("n")
        .count()
        .toDF("threshold", "words_at")
    )
    zero_threshold_row = movies.sparkSession.range(1, numPartitions=1).select(
        lit(0), lit(0)
    )
    descending_window = Window.orderBy(desc("threshold"))
    full_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrences = col("threshold") * col("words_at")
    return (
        histogram.union(zero_threshold_row)
        .withColumns(
            {
                "words_kept": F.sum("words_at").over(descending_window)
                - col("words_at"),
                "occurrences_kept": F.sum(occurrences).over(descending_window)
                - occurrences,
                "occurrences": F.sum(occurrences).over(full_window),
            }
        )
        .filter(col("occurrences") > 0)
        .withColumn("coverage", col("occurrences_kept") / col("occurrences"))
        .drop("occurrences")
    )


def count_phrases(
    movies: DataFrame, threshold: int = 5, max_words: int = 3
) -> DataFrame:
    """Count title n-grams of 2 to ``max_words`` words that occur more than ``threshold`` times.

    ``n`` is the number of occurrences and ``movie_count`` the number of rows containing the phrase.
    """
    # Each match consumes one word and captures its n-gram in a lookahead, so n-grams can overlap.
    patterns = [
        rf"(?<!\w)(?=(\w++(?: \w++){{{extra_words}}}))\w++"
        for extra_words in range(1, max_words)
    ]
    texts = movies.select(array_join(words(col("title")), " ").alias("text"))
    ngrams = concat(
        *[regexp_extract_all("text", lit(pattern), 1) for pattern in patterns]
    )
    # Sorting makes duplicates within a title adjacent, so first occurrences are easy to detect.
    phrases = texts.select(
        prevent_pushdown(sort_array(ngrams)).alias("phrases")
    ).select("phrases", posexplode("phrases").alias("place", "phrase"))
    is_first = ~col("phrase").eqNullSafe(get("phrases", col("place") - 1))
    counts = phrases.groupBy("phrase").agg(
        F.count("*").alias("n"), count_if(is_first).alias("movie_count")
    )
    word_count = size(split("phrase", " ")).alias("word_count")
    return filter_counts_above(counts, threshold).select(
        "phrase", word_count, "n", "movie_count"
    )


def compute_word_cooccurrence(movies: DataFrame, min_count: int = 5) -> DataFrame:
    """Return word pairs that co-occur in at least ``min_count`` titles, with their lift."""
    baskets = checkpoint(count_by(movies, distinct_words(col("title")).alias("items")))
    non_empty_baskets = baskets.filter(size("items") > 0)
    return (
        pair_counts(non_empty_baskets, min_count)
        .withColumn("lift", lift(total(non_empty_baskets)))
        .withColumnsRenamed({"item_a": "word_a", "item_b": "word_b"})
    )


def compute_word_pagerank(movies: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each word's PageRank in the graph of adjacent title words."""
    titles = movies.select(prevent_pushdown(words(col("title"))).alias("words"))
    edges = titles.select("words", posexplode("words").alias("place", "src")).select(
        "src", get("words", col("place") + 1).alias("dst")
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "word")


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18,0)")
