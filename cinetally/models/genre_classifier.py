"""Main genre prediction from titles, using one-vs-rest naive Bayes.

The model is saved as two Parquet tables. ``genres`` holds each genre's prior log-odds. ``words``
holds each title word's log-odds adjustments: a baseline row with a null genre that applies to all
genres, plus one row per genre the word co-occurred with. Training is an aggregation and scoring is
a join, so neither the vocabulary nor the genres have to fit in a single machine's memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    exp,
    explode,
    explode_outer,
    least,
    lit,
    log,
    log1p,
    lower,
    size,
    struct,
    when,
    zeroifnull,
)

from cinetally.models.holdout import TRAINING, role
from cinetally.operators.counts import count_by
from cinetally.operators.features import extract_movie_features
from cinetally.operators.joins import lookup_join, semi_join_movies
from cinetally.sources.folders import require_absent
from cinetally.sources.scratch import checkpoint
from cinetally.sources.tables import write_table

# Additive smoothing for rare words: each word gets this pseudo-count of titles without the genre,
# and the same pseudo-count scaled by the genre's prior odds of titles with it.
PRIOR_TITLES = 3

_GENRES_SCHEMA = "genre string, log_odds double"
_WORDS_SCHEMA = "feature string, genre string, shift double"


def suggest_genres(movies: DataFrame, terms: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model, then score every movie outside the training set.

    The ``role`` is ``unlabelled`` for a movie without a main genre, and ``holdout`` for a labelled
    movie reserved for evaluation.
    """
    split = role(size("labels") > 0, "unlabelled")
    labels = checkpoint(main_genre_labels(movies, terms).withColumn("role", split))
    is_training = col("role") == TRAINING
    train(movies, labels.filter(is_training).select("movie_id", "labels"), model_path)
    targets = labels.filter(~is_training).select("movie_id", "role")
    return predict(movies, targets, model_path)


def main_genre_labels(movies: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each ``movie_id`` with its ``labels``: the listed genres that have no broader term."""
    main_genres = terms.filter(col("broader").isNull()).selectExpr(
        "term", "term AS label"
    )
    movie_genres = movies.select("movie_id", explode_outer("genres").alias("genre"))
    movie_genres = movie_genres.withColumn("term", lower("genre"))
    matched = lookup_join(movie_genres, main_genres, ["term"], how="left")
    return matched.groupBy("movie_id").agg(collect_set("label").alias("labels"))


def train(movies: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Train on the titles of the ids in ``labels`` and save the model to a new directory."""
    require_absent(movies.sparkSession, model_path)
    genre_counts = count_by(labels.select(explode("labels").alias("genre")), "genre")
    odds = (col("n") + 0.5) / (labels.agg(count("*")).scalar() - col("n") + 0.5)
    genres = genre_counts.select("genre", log(odds).alias("log_odds"))
    genres = write_table(genres, f"{model_path}/genres")

    labelled = lookup_join(movies.select("movie_id", "title"), labels, ["movie_id"])
    examples = extract_movie_features(labelled, ["words"], keep=["labels"])
    genre_or_null = explode(array_append("labels", lit(None).cast("string"))).alias(
        "genre"
    )
    counts = checkpoint(
        count_by(examples.select("feature", genre_or_null), "feature", "genre")
    )
    totals = counts.filter(col("genre").isNull()).selectExpr("feature", "n AS titles")
    counts = lookup_join(counts.join(totals, "feature"), genres, ["genre"], how="left")

    scaled_count = col("n") / PRIOR_TITLES
    scaled_total = col("titles") / PRIOR_TITLES
    unseen_shift = -log1p(scaled_total)
    seen_shift = log1p(scaled_count / exp("log_odds")) - log1p(
        scaled_total - scaled_count
    )
    shift = when(col("genre").isNull(), unseen_shift).otherwise(
        seen_shift - unseen_shift
    )
    counts.select("feature", "genre", shift.alias("shift")).write.parquet(
        f"{model_path}/words"
    )


def predict(movies: DataFrame, targets: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_genre`` and ``confidence`` to ``targets``, which has one row per id.

    The confidence is the estimated probability that the movie has that genre. Titles with only
    out-of-vocabulary words get the most frequent genre, and ties go to the genre that sorts first.
    Both columns are null if the model had no training data.
    """
    spark = movies.sparkSession
    genres = spark.read.schema(_GENRES_SCHEMA).parquet(f"{model_path}/genres")
    words = spark.read.schema(_WORDS_SCHEMA).parquet(f"{model_path}/words")
    features = checkpoint(
        extract_movie_features(semi_join_movies(movies, targets), ["words"])
    )
    shifts = (
        lookup_join(features, words, ["feature"])
        .groupBy("movie_id", "genre")
        .agg(F.sum("shift").alias("shift"))
    )
    scores = (
        lookup_join(shifts, genres, ["genre"], how="left")
        .groupBy("movie_id")
        .agg(
            _best_genre_agg(col("log_odds") + col("shift")).alias("best"),
            F.sum(when(col("genre").isNull(), col("shift"))).alias("common_shift"),
        )
    )
    # Among genres that never co-occurred with the title's words, only the most frequent can win.
    best = least("best", genres.agg(_best_genre_agg(col("log_odds"))).scalar())
    log_odds = zeroifnull("common_shift") - best["cost"]
    return targets.join(scores, "movie_id", "left").select(
        *targets.columns,
        best["genre"].alias("predicted_genre"),
        (1 / (1 + exp(-log_odds))).alias("confidence"),
    )


def _best_genre_agg(log_odds: Column) -> Column:
    """Build an aggregate selecting the most likely ``genre`` and its ``cost`` (negated log-odds)."""
    candidate = struct(F.round(-log_odds, 9).alias("cost"), "genre")
    return F.min(when(col("genre").isNotNull(), candidate))
