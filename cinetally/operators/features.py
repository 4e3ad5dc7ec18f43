"""Extract genre and title word features for models and similarity search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, when

from cinetally.operators.counts import explode_report_entries

# The prefixes distinguish the genre "western" from the title word "western".
GENRE_PREFIX = "g:"
WORD_PREFIX = "w:"


def extract_movie_features(
    movies: DataFrame,
    feature_types: Sequence[str] = ("genres", "words"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct ``movie_id`` and ``feature``, across all rows with that id.

    Features are not collected into an array, because an id can have any number of rows.
    The columns in ``keep`` are passed through and must be constant within an id.
    """
    prefix = when(col("report") == "genres", GENRE_PREFIX).otherwise(WORD_PREFIX)
    entries = explode_report_entries(movies, feature_types, keep=["movie_id", *keep])
    feature = concat(prefix, "report_key").alias("feature")
    return entries.select("movie_id", *keep, feature).distinct()
