"""Streaming job that updates the genre, word and year reports as catalog files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cinetally.operators.counts import DEFAULT_THRESHOLD, REPORT_SCHEMA, report_counts
from cinetally.operators.ingest import filter_malformed, parse_catalog
from cinetally.sources.batches import BatchTable
from cinetally.streaming.base import StreamJob, append_to, merge_into


class CatalogReports(StreamJob):
    """Publish the ``reports`` table after each micro-batch; malformed lines go to ``quarantine``.

    The state store holds counts for the full vocabulary. A batch emits only the updated keys that
    qualify for a report, so its cost scales with its own input and the published reports.
    """

    def __init__(
        self, lines: DataFrame, output: str, threshold: int = DEFAULT_THRESHOLD
    ) -> None:
        super().__init__(lines.sparkSession, output)
        self._lines = lines
        self._threshold = threshold
        self._table = BatchTable(
            self.spark, f"{output}/reports", REPORT_SCHEMA, _newest_counts
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        counts = report_counts(
            parse_catalog(self._lines, strict=False), threshold=self._threshold
        )
        return {
            "reports": merge_into(self._table, counts),
            "quarantine": append_to(
                filter_malformed(self._lines), f"{self.output}/quarantine"
            ),
        }

    def read(self) -> DataFrame:
        return self._table.read()


def _newest_counts(totals: DataFrame) -> DataFrame:
    """Return the latest count per report key; totals never decrease, so take the max."""
    return totals.groupBy("report", "report_key").agg(F.max("n").alias("n"))
