"""Streaming jobs over the change log, whose events may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cinetally.jobs.upkeep import IncrementalCounts, StoredCatalog
from cinetally.sources.batches import SNAPSHOT_INTERVAL
from cinetally.streaming.base import StreamJob


class _MergeChanges(StreamJob):
    """Merge each micro-batch into a target that stores all state; the query is stateless."""

    def __init__(
        self, changes: DataFrame, output: str, target: StoredCatalog | IncrementalCounts
    ) -> None:
        super().__init__(changes.sparkSession, output)
        self._changes = changes
        self._target = target

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"changes": self._changes.writeStream.foreachBatch(self._merge)}

    def read(self) -> DataFrame:
        return self._target.read()

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        self._target.merge(batch_id, changes)


class CatalogUpsert(_MergeChanges):
    """Apply a stream of upserts and deletes to a stored copy of ``movies``."""

    def __init__(
        self,
        movies: DataFrame,
        changes: DataFrame,
        output: str,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        catalog = StoredCatalog(movies, f"{output}/catalog", snapshot_every)
        super().__init__(changes, output, catalog)


class LiveCounts(_MergeChanges):
    """Incrementally update the genre and year counts of ``movies`` from a change stream."""

    def __init__(
        self,
        movies: DataFrame,
        changes: DataFrame,
        output: str,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        counts = IncrementalCounts(movies, output, ("genres", "years"), snapshot_every)
        super().__init__(changes, output, counts)
