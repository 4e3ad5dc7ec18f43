"""Schemas, readers and writers for the standard Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.folders import require_absent

# Cap the micro-batch size so that little work is lost if a stream stops during a backlog.
FILES_PER_BATCH = 1000

_EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, provider string, value string"
_RECORD_SCHEMA = "title string, year string, genres array<string>"

SCHEMAS = {
    "catalog_lines": _EXPORT_LINES_SCHEMA,
    "prior_catalog_lines": _EXPORT_LINES_SCHEMA,
    "incoming_lines": (
        "line_id bigint, file_name string, provider string, "
        "sent_at timestamp, received_at timestamp, value string"
    ),
    "movies": f"movie_id bigint, {_RECORD_SCHEMA}",
    "movie_changes": (
        "change_id bigint, movie_id bigint, changed_at timestamp, received_at timestamp, "
        f"is_delete boolean, {_RECORD_SCHEMA}"
    ),
    "genre_terms": "term string, broader string",
    "documents": "doc_id bigint, text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a standard table as a stream; files added to its directory become new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a directory or glob but not a single file; this glob matches either.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. ``path`` must not exist yet."""
    require_absent(df.sparkSession, path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small stored table across all cores before expensive per-row work.

    Parquet splits only at row group boundaries, so a small table is often read by a single task.
    A table that already has more partitions than cores is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > num_cores else df.repartition(num_cores)
