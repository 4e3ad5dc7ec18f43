"""Streaming deduplication that tolerates skew from heavily duplicated keys."""

import numpy as np
from pyspark.sql import DataFrame

from cinetally.operators.arrow import Batches, map_batches


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row seen for each integer ``key``, storing only the keys as state.

    Unlike a batch ``distinct``, streaming deduplication shuffles all duplicates of a key to a
    single task. Each Arrow batch is therefore deduplicated map-side before the shuffle.
    """
    return map_batches(
        stream_df, _deduplicate_batches, stream_df.schema, key=key
    ).dropDuplicates([key])


def _deduplicate_batches(batches: Batches, key: str) -> Batches:
    for batch in batches:
        _, first_indices = np.unique(np.asarray(batch[key]), return_index=True)
        yield batch.take(first_indices)
