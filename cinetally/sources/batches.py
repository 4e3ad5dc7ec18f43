"""A merge-on-read Parquet table that is updated incrementally from numbered batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.folders import (
    WrittenFolder,
    list_complete_subfolders,
    size_in_bytes,
    write_once,
)

# Maximum number of folders to merge when reading a large table.
SNAPSHOT_INTERVAL = 16
# Compaction rewrites the full table once later batches reach this fraction of the snapshot size.
_REWRITE_SHARE = 0.25


class _Part(NamedTuple):
    """One folder of a table.

    It holds a full ``snapshot``, the ``delta`` from a single batch, or a ``rollup`` of all
    batches since the last snapshot.
    """

    batch_id: int
    kind: str

    @classmethod
    def named(cls, name: str) -> "_Part":
        batch_id, kind = name.split("-")
        return cls(int(batch_id), kind)

    @property
    def name(self) -> str:
        return f"{self.batch_id:010d}-{self.kind}"


class BatchTable:
    """A table with idempotent writes: each batch ID is applied exactly once, even if replayed.

    ``merge`` combines rows from multiple batches, for example by summing counts per key. It must
    be associative: merging in stages must give the same rows as merging all at once.

    Most batches are written as deltas and merged on read. When a read would span more than
    ``snapshot_every`` folders, the table is compacted into a new snapshot. If the batches are
    still small relative to the snapshot, only they are compacted, into a rollup. This keeps
    rewrites of a large table proportional to the volume of changes. With ``snapshot_every=1``,
    every batch writes a full snapshot.

    Completed folders are immutable and commits are atomic: a crash leaves the table in its state
    from either before or after the batch. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 1,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._written: dict[_Part, WrittenFolder] = {}

    def last_batch_id(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        parts = self._parts()
        return parts[-1].batch_id if parts else None

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Batch IDs must be increasing."""
        last_id = self.last_batch_id()
        return last_id is not None and batch_id <= last_id

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write a batch unless it is already committed. Its own rows must already be merged."""
        if batch_id < 0:
            raise ValueError(f"Batch numbers start at 0, got {batch_id}")
        parts = self._parts()
        if parts and batch_id <= parts[-1].batch_id:
            return
        if not parts:
            self._write(_Part(batch_id, "snapshot"), batch_df)
        elif len(parts) < self._snapshot_every:
            self._write(_Part(batch_id, "delta"), batch_df)
        else:
            kind = "rollup" if self._grew_little(parts) else "snapshot"
            to_compact = parts[1:] if kind == "rollup" else parts
            self._write(
                _Part(batch_id, kind),
                self._merge(self._load(to_compact).unionByName(batch_df)),
            )
            self._remove_own_parts(keep=[*parts, *self._parts()])

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``as_of``, which defaults to the latest.

        The previous version is always readable; older versions may have been cleaned up.
        If given, ``keys`` filters the rows with a semi join on all its columns before merging.
        """
        parts = self._parts(as_of)
        df = self._load(parts)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi").select(df.columns)
        return self._merge(df) if len(parts) > 1 else df

    def _parts(self, as_of: int | None = None) -> list[_Part]:
        """Return the latest snapshot up to ``as_of``, its latest rollup, and subsequent deltas."""
        parts: list[_Part] = []
        for part in map(_Part.named, list_complete_subfolders(self._spark, self._path)):
            if as_of is None or part.batch_id <= as_of:
                base_parts = {"snapshot": [], "rollup": parts[:1], "delta": parts}[
                    part.kind
                ]
                parts = [*base_parts, part]
        return parts

    def _grew_little(self, parts: list[_Part]) -> bool:
        snapshot_size, *delta_sizes = (
            size_in_bytes(self._spark, self._folder(part)) for part in parts
        )
        return 0 < sum(delta_sizes) < _REWRITE_SHARE * snapshot_size

    def _folder(self, part: _Part) -> str:
        return f"{self._path}/{part.name}"

    def _load(self, parts: list[_Part]) -> DataFrame:
        folders = [self._folder(part) for part in parts]
        if not folders:
            # limit(0) tells the optimizer the relation is empty, so it can prune downstream joins.
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _write(self, part: _Part, df: DataFrame) -> None:
        folder = write_once(self._spark, self._folder(part), df.write.parquet)
        if folder is not None:
            self._written[part] = folder

    def _remove_own_parts(self, keep: list[_Part]) -> None:
        """Delete obsolete folders this instance wrote, keeping the previous version for readers."""
        for part in sorted(self._written.keys() - keep, reverse=True):
            self._written.pop(part).remove()
