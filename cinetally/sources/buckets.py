"""A copy of a table, hash-bucketed by ``movie_id`` so that lookups avoid a full scan."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cinetally.operators.joins import semi_join_movies
from cinetally.sources.folders import list_complete_subfolders, exists, write_once

ROWS_PER_BUCKET = 1_000_000


class MovieBuckets:
    """A copy of ``df`` stored at ``path``, partitioned by hash bucket of ``movie_id``.

    The bucket count scales with the row count. It is fixed at write time and used as the name of
    the output folder.
    """

    def __init__(
        self, df: DataFrame, path: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> None:
        self._spark = df.sparkSession
        self._rows = df
        self._path = path
        self._rows_per_bucket = rows_per_bucket

    def store(self) -> int:
        """Write the bucketed copy unless it is already complete, and return the bucket count."""
        if complete_folders := list_complete_subfolders(self._spark, self._path):
            return int(complete_folders[0])
        num_buckets = max(1, math.ceil(self._rows.count() / self._rows_per_bucket))
        # Rebalance so that a bucket skewed by a hot key can be written by multiple tasks.
        bucketed_df = self._rows.withColumn("bucket", _bucket_id(num_buckets)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed_df.write.partitionBy("bucket")
        write_once(self._spark, f"{self._path}/{num_buckets}", writer.parquet)
        return num_buckets

    def rows_of(self, movies: DataFrame) -> DataFrame:
        """Return rows whose ID is in the materialized ``movies``, reading only their buckets."""
        num_buckets = self.store()
        buckets = movies.select(_bucket_id(num_buckets)).distinct().collect()
        folders = [
            f"{self._path}/{num_buckets}/bucket={bucket}" for (bucket,) in buckets
        ]
        folders = [folder for folder in folders if exists(self._spark, folder)]
        if not folders:
            return self._rows.limit(0)
        return semi_join_movies(
            self._spark.read.schema(self._rows.schema).parquet(*folders), movies
        )


def _bucket_id(num_buckets: int) -> Column:
    return pmod(xxhash64(col("movie_id").cast("bigint")), lit(num_buckets))
