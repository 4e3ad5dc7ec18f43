"""Full-text search and autocomplete over movie titles.

For indexing and search, each movie id with a title is one document. An id with multiple titles
uses the lexicographically smallest.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    posexplode_outer,
    sequence,
    size,
    substring,
    when,
)

from cinetally.functions.words import MIN_WORD_LENGTH, distinct_words, words
from cinetally.operators.counts import count_by
from cinetally.operators.joins import (
    find_hot_keys,
    lookup_join,
    split_duplicate_candidates,
    with_task_count,
)
from cinetally.operators.ranking import top_k_per_group
from cinetally.operators.terms import word_occurrences
from cinetally.sources.scratch import checkpoint

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# The longest prefix length that every word is guaranteed to have.
_PARTITION_PREFIX_LENGTH = MIN_WORD_LENGTH
# A stem (partition prefix) with more words than this is a hot key and is split across tasks.
_MAX_STEM_WORDS = 20_000


def build_title_documents(movies: DataFrame) -> DataFrame:
    """Return one ``title`` per ``movie_id``, excluding ids without a title."""
    titled_movies = movies.filter(col("title").isNotNull())
    return titled_movies.groupBy("movie_id").agg(F.min("title").alias("title"))


def build_inverted_index(movies: DataFrame) -> DataFrame:
    """Build an inverted index with one row per (word, movie) pair and a TF-IDF ``weight``.

    Each partition is sorted by word and movie. Once written, a lookup reads only the file pages
    containing its word, while a very common word is still distributed across many files.
    """
    tokens = build_title_documents(movies).select(
        "movie_id", posexplode_outer(words(col("title"))).alias("place", "word")
    )
    entries = checkpoint(
        tokens.groupBy("movie_id", "word").agg(
            count("*").alias("tf"), (F.min("place") + 1).alias("first_position")
        )
    )
    # Each document has exactly one entry at position 1, or one with a null position if it is empty.
    document_count = entries.agg(
        count_if(coalesce("first_position", lit(1)) == 1)
    ).scalar()
    postings = entries.filter(col("word").isNotNull())
    doc_frequencies = checkpoint(postings.groupBy("word").agg(count("*").alias("df")))
    weight = col("tf") * log(1 + document_count / col("df"))
    return (
        lookup_join(postings, doc_frequencies, ["word"], "df")
        .select(
            "word", "movie_id", "tf", "first_position", "df", weight.alias("weight")
        )
        .sortWithinPartitions("word", "movie_id")
    )


def query_index(index: DataFrame, search_texts: Sequence[str]) -> DataFrame:
    """Return movies whose title contains all words of a query, with their summed ``weight``.

    The word filter is pushed down to the stored index scan, so only matching pages are read.
    """
    query_terms = _tokenize_queries(index.sparkSession, search_texts)
    postings = index.filter(
        col("word").isin([row.word for row in query_terms.collect()])
    )
    return (
        postings.join(broadcast(query_terms), "word")
        .groupBy("search_text", "movie_id")
        .agg(F.sum("weight").alias("weight"), count("*").alias("found"))
        .filter(col("found") == size(distinct_words(col("search_text"))))
        .drop("found")
    )


def search_titles(
    movies: DataFrame, search_texts: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top ``k`` matches per query by BM25 score, in one pass over the catalog."""
    query_words = distinct_words(lit(" ".join(search_texts)))
    documents = checkpoint(
        build_title_documents(movies)
        .withColumn("words", words(col("title")))
        .select(
            "movie_id",
            size("words").alias("length"),
            when(arrays_overlap("words", query_words), col("title")).alias("title"),
        )
    )
    document_count, mean_length = documents.agg(count("*"), avg("length")).first()
    postings = checkpoint(
        word_occurrences(documents)
        .filter(array_contains(query_words, col("word")))
        .groupBy("movie_id", "title", "length", "word")
        .agg(count("*").alias("tf"))
    )
    doc_frequencies = postings.groupBy("word").agg(count("*").alias("df"))

    tf, doc_freq = col("tf"), col("df")
    idf = log(1 + (document_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - BM25_B + BM25_B * col("length") / mean_length
    score = F.sum(idf * (BM25_K1 + 1) * tf / (tf + BM25_K1 * length_norm))
    # Both broadcast tables are small, with one row per query word.
    scored = (
        postings.join(broadcast(doc_frequencies), "word")
        .join(broadcast(_tokenize_queries(movies.sparkSession, search_texts)), "word")
        .groupBy("search_text", "movie_id", "title")
        .agg(score.alias("score"))
    )
    # Round before ranking: floating-point summation order can make tied scores differ slightly.
    rank_order = [F.round("score", 9).desc(), "movie_id"]
    return top_k_per_group(scored, ["search_text"], rank_order, k, "hit_rank")


def build_word_completions(movies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent completions for every title word prefix (``typed``).

    ``movie_count`` is the number of ids with the word in any of their titles, and
    ``completion_count`` is the number of words with that prefix.

    Each word is shuffled once by its stem, a fixed-length prefix. This co-locates all completions
    of the stem and of longer prefixes, so they are ranked within one partition. Shorter prefixes
    and those of hot stems are reduced map-side first, so no task receives millions of words.
    """
    vocabulary = checkpoint(_count_movies_per_word(movies))
    stemmed = vocabulary.withColumn(
        "stem", substring("word", 1, _PARTITION_PREFIX_LENGTH)
    )
    hot_stems = find_hot_keys(count_by(stemmed, "stem"), ["stem"], "n", _MAX_STEM_WORDS)
    stemmed = with_task_count(stemmed, hot_stems, ["stem"])
    is_single_task = col("tasks") == 1
    word_length = length("word")

    # Rows are exploded after this shuffle, so AQE must not coalesce its partitions by size.
    num_partitions = int(movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_stem = stemmed.filter(is_single_task).repartition(num_partitions, "stem")
    local_top_k = _rank_within_partitions(
        _explode_prefixes(by_stem, _PARTITION_PREFIX_LENGTH, word_length), k
    )
    max_two_phase_length = when(is_single_task, _PARTITION_PREFIX_LENGTH - 1).otherwise(
        word_length
    )
    two_phase_top_k = _rank_two_phase(
        _explode_prefixes(stemmed, 1, max_two_phase_length), k
    )
    return two_phase_top_k.unionByName(local_top_k).sortWithinPartitions(
        "typed", "word_rank"
    )


def _count_movies_per_word(movies: DataFrame) -> DataFrame:
    """Compute each word's ``movie_count``. Only multi-row ids need a shuffle to deduplicate."""
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        movies.select("movie_id", "title"), "movie_id"
    )
    candidate_words = (
        word_occurrences(duplicate_candidates).select("movie_id", "word").distinct()
    )
    unique_row_words = unique_rows.select(
        "movie_id", explode(distinct_words(col("title"))).alias("word")
    )
    movie_words = candidate_words.unionByName(unique_row_words)
    return movie_words.groupBy("word").agg(count("*").alias("movie_count"))


def _explode_prefixes(
    stemmed: DataFrame, min_length: int, max_length: Column
) -> DataFrame:
    """Explode each word into one row per prefix (``typed``) in the inclusive length range."""
    lengths = stemmed.withColumn(
        "length", explode(sequence(lit(min_length), max_length))
    )
    return lengths.select(
        left("word", "length").alias("typed"), "stem", "word", "movie_count"
    )


def _rank_within_partitions(prefixes: DataFrame, k: int) -> DataFrame:
    """Rank and count completions in one sort, with no shuffle if already partitioned by stem."""
    keys = ["typed", "stem"]
    rank_order = [desc("movie_count"), "word"]
    prefix_window = Window.partitionBy(*keys).orderBy(*rank_order)
    completion_count = count("*").over(
        prefix_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_counts = prefixes.withColumn("completion_count", completion_count)
    return top_k_per_group(with_counts, keys, rank_order, k, "word_rank").drop("stem")


def _rank_two_phase(prefixes: DataFrame, k: int) -> DataFrame:
    """Rank and count completions by merging each task's top ``k`` and partial count per prefix."""
    prefixes = prefixes.drop("stem")
    top_k = top_k_per_group(
        prefixes, ["typed"], [desc("movie_count"), "word"], k, "word_rank"
    )
    totals = prefixes.groupBy("typed").agg(count("*").alias("completion_count"))
    return top_k.join(totals.hint("merge"), "typed")


def _tokenize_queries(spark: SparkSession, search_texts: Sequence[str]) -> DataFrame:
    queries = pa.table(
        {"search_text": pa.array(sorted(set(search_texts)), pa.string())}
    )
    query_word = explode(distinct_words(col("search_text")))
    return spark.createDataFrame(queries).withColumn("word", query_word)
