"""Release year estimation from title words and genres.

The estimate is the mean year plus one additive effect per feature: the smoothed offset of that
feature's movies from the mean. The model is saved as two Parquet tables, ``years`` and ``effects``.
Training is an aggregation and scoring is a join, so no features need pruning to fit in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from cinetally.functions.periods import known_year
from cinetally.models.holdout import TRAINING, role
from cinetally.operators.features import extract_movie_features
from cinetally.operators.joins import lookup_join, semi_join_movies
from cinetally.sources.folders import require_absent
from cinetally.sources.scratch import checkpoint
from cinetally.sources.tables import write_table

# Pseudo-count of mean-year movies added to each feature, which shrinks rare features' effects.
PRIOR_MOVIES = 10

_YEARS_SCHEMA = "mean_year double, first_year int, last_year int"
_EFFECTS_SCHEMA = "feature string, n bigint, effect double"


def estimate_years(movies: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model, then estimate the year of every movie outside the training set.

    The ``role`` is ``undated`` for a movie without a known year, and ``holdout`` for a dated movie
    reserved for evaluating the estimates against ``known_year``.
    """
    years = movies.groupBy("movie_id").agg(
        F.min(known_year(col("year"))).alias("known_year")
    )
    split = role(col("known_year").isNotNull(), "undated").alias("role")
    years = checkpoint(years.select("movie_id", split, "known_year"))
    is_training = col("role") == TRAINING
    train(
        movies, years.filter(is_training).select("movie_id", "known_year"), model_path
    )
    return predict(movies, years.filter(~is_training), model_path)


def train(movies: DataFrame, years: DataFrame, model_path: str) -> None:
    """Train on the ``known_year`` of the ids in ``years`` and save the model to a new directory."""
    require_absent(movies.sparkSession, model_path)
    summary = years.agg(
        avg("known_year").alias("mean_year"),
        F.min("known_year").alias("first_year"),
        F.max("known_year").alias("last_year"),
    )
    mean_year = lit(write_table(summary, f"{model_path}/years").first().mean_year).cast(
        "double"
    )
    examples = extract_movie_features(
        lookup_join(movies, years, ["movie_id"]), keep=["known_year"]
    )
    effect = (F.sum("known_year") - mean_year * count("*")) / (
        count("*") + PRIOR_MOVIES
    )
    effects = examples.groupBy("feature").agg(
        count("*").alias("n"), effect.alias("effect")
    )
    effects.write.parquet(f"{model_path}/effects")


def predict(movies: DataFrame, targets: DataFrame, model_path: str) -> DataFrame:
    """Add ``estimated_year`` to ``targets``, which has one row per id.

    Estimates are clamped to the range of training years, and are null if there was no training data.
    """
    spark = movies.sparkSession
    summary = spark.read.schema(_YEARS_SCHEMA).parquet(f"{model_path}/years").first()
    mean_year, first_year, last_year = (lit(year).cast("double") for year in summary)
    effects = spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{model_path}/effects")
    features = checkpoint(extract_movie_features(semi_join_movies(movies, targets)))
    shifts = (
        lookup_join(features, effects, ["feature"])
        .groupBy("movie_id")
        .agg(F.sum("effect").alias("shift"))
    )
    estimate = mean_year + coalesce("shift", lit(0.0))
    clamped = least(greatest(estimate, first_year), last_year)
    return targets.join(shifts, "movie_id", "left").select(
        *targets.columns, clamped.alias("estimated_year")
    )
