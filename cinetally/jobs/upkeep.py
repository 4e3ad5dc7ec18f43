"""Incremental maintenance of a stored catalog and its counts from batches of changes.

The batch and streaming jobs share these classes. Merges are idempotent: replaying a batch id has
no effect, nor does replaying the same changes under a new id. Streams supply their own batch ids;
a batch job can get one from ``batch_for``, which lets it be rerun on a growing change log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cinetally.jobs.reports import write_reports
from cinetally.operators.changes import (
    RECORD_COLUMNS,
    latest_changes,
    drop_tombstones,
    merge_latest_changes,
)
from cinetally.operators.counts import (
    DEFAULT_THRESHOLD,
    REPORT_SCHEMA,
    REPORTS,
    count_by,
    is_listed,
    explode_report_entries,
    sum_by,
)
from cinetally.sources.batches import SNAPSHOT_INTERVAL, BatchTable
from cinetally.sources.buckets import ROWS_PER_BUCKET, MovieBuckets
from cinetally.sources.scratch import checkpoint

_REPORT_SOURCE_COLUMNS = {"genres": "genres", "years": "year", "words": "title"}
_EDIT_COLUMNS = ("movie_id", *RECORD_COLUMNS, "change_id", "changed_at", "is_delete")
_EDIT_SCHEMA = (
    "movie_id bigint, title string, year string, genres array<string>, "
    "change_id bigint, changed_at timestamp, is_delete boolean"
)


class StoredCatalog:
    """A copy of ``movies`` at ``path`` that changes are merged into; ``movies`` is not modified.

    Updated rows keep the timestamp and id of their change, and deleted movies leave a tombstone,
    so a late-arriving older change cannot overwrite an update or restore a deleted movie.
    """

    def __init__(
        self, movies: DataFrame, path: str, snapshot_every: int = SNAPSHOT_INTERVAL
    ) -> None:
        self._movies = movies.select("movie_id", *RECORD_COLUMNS)
        self._table = BatchTable(
            movies.sparkSession, path, _EDIT_SCHEMA, _apply_latest_edits, snapshot_every
        )

    def batch_for(self, changes: DataFrame) -> int:
        """Return the next batch id if ``changes`` has anything new, otherwise the last batch id."""
        return _resolve_batch_id(self._table, changes)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Merge one batch. The first writes a full copy; later ones usually write only edits."""
        if self._table.has(batch_id):
            return
        rows = latest_changes(changes.select(*_EDIT_COLUMNS))
        if self._table.last_batch_id() is None:
            rows = merge_latest_changes(self._movies, checkpoint(rows))
        self._table.add(batch_id, rows)

    def read(self) -> DataFrame:
        """Return the current catalog; ``change_id`` is null for rows that were never changed."""
        if self._table.last_batch_id() is None:
            return self._movies.withColumn("change_id", lit(None).cast("bigint"))
        return drop_tombstones(self._table.read())


class IncrementalCounts:
    """Report counts at ``path``, updated incrementally from changes to ``movies``.

    The full catalog is counted once, including words below the threshold. Each batch then retracts
    the old counts of its movies and adds their new counts, so only those movies are recounted.
    Lookups read only the relevant buckets of a catalog copy written with the initial count.
    """

    def __init__(
        self,
        movies: DataFrame,
        path: str,
        reports: Sequence[str] = REPORTS,
        snapshot_every: int = SNAPSHOT_INTERVAL,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        spark = movies.sparkSession
        self._movies = movies.select(
            "movie_id", *(_REPORT_SOURCE_COLUMNS[name] for name in reports)
        )
        self._buckets = MovieBuckets(self._movies, f"{path}/movies", rows_per_bucket)
        self._reports = reports
        # Version 0 of the counts is the base catalog, and batch b produces version b + 1.
        self._counts = BatchTable(
            spark, f"{path}/counts", REPORT_SCHEMA, _sum_count_deltas, snapshot_every
        )
        self._edits = BatchTable(
            spark, f"{path}/edits", _EDIT_SCHEMA, latest_changes, snapshot_every
        )

    def batch_for(self, changes: DataFrame) -> int:
        """Return the next batch id if ``changes`` has anything new, otherwise the last batch id."""
        return _resolve_batch_id(self._edits, changes)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Update the counts with one batch of changes."""
        self._count_catalog_once()
        last_batch_id = self._edits.last_batch_id()
        if last_batch_id is not None and not self._counts.has(last_batch_id + 1):
            # Recover a run that wrote its edits but not its counts; they may differ from `changes`.
            self._count_batch(last_batch_id, checkpoint(self._edits.read()))
        if not self._edits.has(batch_id):
            incoming = checkpoint(latest_changes(changes.select(*_EDIT_COLUMNS)))
            self._edits.add(batch_id, incoming)
            self._count_batch(batch_id, incoming)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return all counts as of batch ``as_of`` (default: latest); -1 is the base catalog."""
        self._count_catalog_once()
        return self._counts.read(None if as_of is None else as_of + 1)

    def _count_batch(self, batch_id: int, incoming: DataFrame) -> None:
        prior_edits = self._edits.read(batch_id - 1, keys=incoming.select("movie_id"))
        prior_edits = checkpoint(prior_edits) if batch_id > 0 else prior_edits
        before = merge_latest_changes(self._buckets.rows_of(incoming), prior_edits)
        after = latest_changes(prior_edits.unionByName(incoming))
        signed_rows = drop_tombstones(before).withColumn("n", lit(-1))
        signed_rows = signed_rows.union(drop_tombstones(after).withColumn("n", lit(1)))
        deltas = _sum_count_deltas(
            explode_report_entries(signed_rows, self._reports, keep=["n"])
        )
        self._counts.add(batch_id + 1, deltas)

    def _count_catalog_once(self) -> None:
        self._buckets.store()
        if not self._counts.has(0):
            entries = explode_report_entries(self._movies, self._reports)
            self._counts.add(0, count_by(entries, "report", "report_key"))


def upsert_catalog(
    movies: DataFrame, changes: DataFrame, output: str, batch_id: int | None = None
) -> DataFrame:
    """Merge a batch of changes into the catalog at ``output``, and return the updated catalog.

    ``movies`` is the base catalog for the first batch. Later batches usually write only edits.
    If ``batch_id`` is omitted, the changes form the next batch unless all are already merged.
    """
    catalog = StoredCatalog(movies, output)
    catalog.merge(catalog.batch_for(changes) if batch_id is None else batch_id, changes)
    return catalog.read()


def refresh_reports(
    movies: DataFrame,
    changes: DataFrame,
    output: str,
    batch_id: int | None = None,
    threshold: int = DEFAULT_THRESHOLD,
    num_files: int | None = None,
) -> DataFrame:
    """Update the counts at ``output`` from a batch and write ``reports/batch=<batch_id>``.

    Returns the counts that changed, with flags for whether each was listed before and after.
    If ``batch_id`` is omitted, the changes form the next batch unless all are already counted.
    """
    counts = IncrementalCounts(movies, output)
    if batch_id is None:
        batch_id = counts.batch_for(changes)
    counts.merge(batch_id, changes)
    old = counts.read(as_of=batch_id - 1)
    new = counts.read(as_of=batch_id)
    listed = new.filter(is_listed(col("n"), threshold))
    write_reports(listed, f"{output}/reports/batch={batch_id}", num_files=num_files)

    combined = old.select(
        "report", "report_key", col("n").alias("old_n"), lit(0).alias("new_n")
    )
    combined = combined.union(new.select("report", "report_key", lit(0), "n"))
    return (
        combined.groupBy("report", "report_key")
        .agg(F.sum("old_n").alias("old_n"), F.sum("new_n").alias("new_n"))
        .filter(col("old_n") != col("new_n"))
        .withColumn("was_listed", is_listed(col("old_n"), threshold))
        .withColumn("is_listed", is_listed(col("new_n"), threshold))
    )


def _resolve_batch_id(table: BatchTable, changes: DataFrame) -> int:
    last_id = table.last_batch_id()
    if last_id is None:
        return 0
    columns = ["movie_id", "changed_at", "change_id"]
    applied = table.read().select(*columns).dropna()
    latest = latest_changes(applied.union(changes.select(*columns)))
    return (
        last_id
        if latest.join(applied, "change_id", "left_anti").isEmpty()
        else last_id + 1
    )


def _apply_latest_edits(rows: DataFrame) -> DataFrame:
    """Compact base rows and any number of edits per movie into the current rows."""
    is_edit = col("change_id").isNotNull()
    return merge_latest_changes(
        rows.filter(~is_edit), checkpoint(latest_changes(rows.filter(is_edit)))
    )


def _sum_count_deltas(moves: DataFrame) -> DataFrame:
    return sum_by(moves, "report", "report_key").filter(col("n") != 0)
