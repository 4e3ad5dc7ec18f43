"""Intermediate results, stored in the directory configured by ``spark.checkpoint.dir``.

The directory is on shared storage, so stored results survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cinetally.session import is_local_mode
from cinetally.sources.folders import write_once

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="cinetally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory without creating it."""
    return f"{get_scratch_dir(spark)}/cinetally-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_files(
    spark: SparkSession, label: str, write: Callable[[str], object]
) -> Iterator[str]:
    """Call ``write`` with a new scratch path, yield the path, and delete the output on exit."""
    path = new_scratch_path(spark, label)
    folder = write_once(spark, path, write)
    try:
        yield path
    finally:
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory so it can be reused."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_by(
    df: DataFrame, key: str | list[str], num_partitions: int
) -> DataFrame:
    """Repartition by ``key`` and checkpoint, so later joins and aggregations on it skip a shuffle.

    With adaptive query execution (AQE), Spark loses a checkpoint's partitioning, so AQE is
    disabled for the session during this call. This does not affect any results.
    """
    conf = df.sparkSession.conf
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    previous = {setting: conf.get(setting, None) for setting in overrides}
    try:
        for setting, value in overrides.items():
            conf.set(setting, value)
        return checkpoint(df.repartition(num_partitions, key))
    finally:
        for setting, value in previous.items():
            if value is None:
                conf.unset(setting)
            else:
                conf.set(setting, value)
