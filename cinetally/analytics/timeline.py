"""Time series analyses of releases and genres.

Every movie row is counted once per distinct genre. A year is known if it is between 1800 and 2099,
so a window over years contains at most 300 rows regardless of catalog size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from cinetally.functions.genres import genre_set
from cinetally.functions.periods import to_decade, known_year
from cinetally.operators.counts import count_by, sum_by
from cinetally.operators.ranking import rank_by_count, with_percentiles
from cinetally.sources.scratch import checkpoint


def count_by_genre_and_year(movies: DataFrame) -> DataFrame:
    """Count rows (``n``) per ``genre`` and ``year``, the base aggregate for this module.

    A null year means unknown. A null genre is the total over all movies, with or without genres.
    """
    raw_counts = count_by(movies, "genres", "year")
    genres_with_total = array_append(genre_set(col("genres")), lit(None).cast("string"))
    exploded = raw_counts.select(
        explode(genres_with_total).alias("genre"),
        known_year(col("year")).alias("year"),
        "n",
    )
    return sum_by(exploded, "genre", "year")


def count_by_genre_and_period(movies: DataFrame) -> DataFrame:
    """Count each genre's rows per ``year``, per ``decade`` and over ``all`` time.

    Rows without a known year fall in period 0, and the null genre counts every movie once.
    """
    year = coalesce("year", lit(0))
    periods = create_map(
        lit("year"), year, lit("decade"), to_decade(year), lit("all"), lit(0)
    )
    exploded = count_by_genre_and_year(movies).select(
        "genre", explode(periods).alias("period_type", "period"), "n"
    )
    return sum_by(exploded, "genre", "period_type", "period")


def compute_genre_shares(movies: DataFrame) -> DataFrame:
    """Compute each genre's share and rank per decade, along with its previous decade's share.

    ``previous_share`` is 0 if the genre was absent in that decade, and null if it has no movies.
    """
    yearly_counts = count_by_genre_and_year(movies).filter(col("year").isNotNull())
    counts = checkpoint(
        sum_by(yearly_counts, "genre", to_decade(col("year")).alias("decade"))
    )
    prev_decade_window = (
        Window.partitionBy("genre").orderBy("decade").rangeBetween(-10, -10)
    )
    # At most 30 rows, so this is safe to broadcast.
    decade_totals = counts.filter(col("genre").isNull()).select(
        "decade",
        col("n").alias("decade_n"),
        F.max("n").over(prev_decade_window).alias("previous_decade_n"),
    )
    previous_n = coalesce(F.max("n").over(prev_decade_window), lit(0))
    return (
        rank_by_count(counts.filter(col("genre").isNotNull()), "decade", "genre_rank")
        .join(broadcast(decade_totals), "decade")
        .select(
            "decade",
            "genre",
            "n",
            (col("n") / col("decade_n")).alias("share"),
            "genre_rank",
            (previous_n / col("previous_decade_n")).alias("previous_share"),
        )
    )


def build_genre_profiles(movies: DataFrame) -> DataFrame:
    """Compute each genre's first, last, mean, median and peak release year."""
    counts = count_by_genre_and_year(movies).filter(col("genre").isNotNull())
    dated_n = when(col("year").isNotNull(), col("n")).otherwise(0)
    return (
        with_percentiles(counts, "genre", "year", {"median_year": 50})
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n"),
            F.sum(dated_n).alias("dated_n"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            try_divide(F.sum(col("year") * col("n")), F.sum(dated_n)).alias(
                "mean_year"
            ),
            F.min("median_year").alias("median_year"),
            min_by("year", struct(-dated_n, "year")).alias("peak_year"),
        )
    )


def compute_release_trend(movies: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute yearly releases with the year-over-year change, moving average and running total.

    Missing years are zero-filled. The average covers ``window_years`` years, or fewer at the start
    of the series.
    """
    # Unknown years are dropped, so the unpartitioned windows contain at most 300 rows.
    counts = (
        count_by(movies, "year")
        .select(known_year(col("year")).alias("known"), "n")
        .dropna()
    )
    previous_year = lag("known").over(Window.orderBy("known"))
    year_range = sequence(coalesce(previous_year + 1, "known"), "known")
    series = (
        counts.withColumn("years", year_range)
        .withColumn("year", explode("years"))
        .select(
            "year", when(col("year") == col("known"), col("n")).otherwise(0).alias("n")
        )
    )
    year_window = Window.orderBy("year")
    return series.withColumns(
        {
            "delta": col("n") - lag("n").over(year_window),
            "moving_avg": avg("n").over(year_window.rowsBetween(1 - window_years, 0)),
            "running_n": F.sum("n").over(year_window),
        }
    )


def forecast_releases(
    movies: DataFrame,
    first_year: int = 2005,
    last_year: int = 2024,
    years_ahead: int = 5,
) -> DataFrame:
    """Forecast each genre's yearly releases using least-squares linear regression.

    Years without releases count as 0. They contribute nothing to either regression sum, so no gap
    filling is needed. Negative forecasts are clamped to 0.
    """
    if last_year <= first_year:
        raise ValueError("A trend needs at least two years of history")
    num_years = last_year - first_year + 1
    mean_year = (first_year + last_year) / 2
    sum_of_squares = num_years * (num_years * num_years - 1) / 12
    in_history = col("genre").isNotNull() & col("year").between(first_year, last_year)
    forecast_year = explode(sequence(lit(last_year + 1), lit(last_year + years_ahead)))
    prediction = col("history_n") / num_years + col("slope") * (
        col("forecast_year") - mean_year
    )
    return (
        count_by_genre_and_year(movies)
        .filter(in_history)
        .groupBy("genre")
        .agg(
            F.sum("n").alias("history_n"),
            (F.sum((col("year") - mean_year) * col("n")) / sum_of_squares).alias(
                "slope"
            ),
        )
        .withColumn("forecast_year", forecast_year)
        .select(
            "genre",
            "forecast_year",
            "history_n",
            F.round("slope", 6).alias("slope"),
            F.round(greatest(prediction, lit(0.0)), 6).alias("forecast_n"),
        )
    )
