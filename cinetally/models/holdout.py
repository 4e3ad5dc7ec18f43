"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

HOLDOUT_ONE_IN = 5
TRAINING = "training"


def role(has_label: Column, unlabelled_role: str) -> Column:
    """Return ``training`` or ``holdout`` for labelled movies, and ``unlabelled_role`` otherwise.

    The split depends only on the id, so assignments stay stable as the catalog changes.
    """
    return (
        when(~has_label, unlabelled_role)
        .when(col("movie_id") % HOLDOUT_ONE_IN == 0, "holdout")
        .otherwise(TRAINING)
    )
