"""Base class and sinks for streaming jobs: query lifecycle and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinetally.session import is_local_mode
from cinetally.sources.batches import BatchTable
from cinetally.sources.scratch import checkpoint

# A line or its duplicate may arrive arbitrarily late, so no watermark can expire state. RocksDB
# keeps that state on disk instead of on the heap. Values set on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_FAILURE_POLL_SECONDS = 5


class StreamJob(ABC):
    """One or more streaming queries that maintain the tables in the ``output`` directory."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint directory name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the job runs."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the job's queries in the background.

        With a trigger ``interval`` such as ``"1 minute"`` they keep polling for input. Without one
        they process all available input and stop.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        with _apply_state_defaults(self.spark):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.output}/progress/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def run(self, interval: str | None = None) -> DataFrame:
        """Run the job until it terminates and return its result. Stop all queries if one fails."""
        queries = self.start(interval)
        try:
            running = queries
            while running:
                running = [
                    q for q in running if not q.awaitTermination(_FAILURE_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()


def append_to(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet table. The file sink's metadata log prevents duplicate batches."""
    return stream_df.writeStream.format("parquet").option("path", path)


def merge_into(
    table: BatchTable,
    totals_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Apply ``transform`` to each micro-batch's updated totals and add the result to ``table``."""

    def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits state only if the batch is computed, so force an action on replays too.
            updates_df.count()
        else:
            table.add(batch_id, transform(updates_df))

    return totals_df.writeStream.outputMode("update").foreachBatch(merge_batch)


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[int, DataFrame], None]
) -> DataStreamWriter:
    """Call ``handler(batch_id, batch_df)`` on each micro-batch, checkpointed for reuse."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_id, checkpoint(batch_df))

    return stream_df.writeStream.foreachBatch(process_batch)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_DEFAULTS``; each query copies the session config when it starts."""
    defaults = dict(STATE_DEFAULTS)
    if is_local_mode(spark):
        # Each partition opens its own state store; the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
