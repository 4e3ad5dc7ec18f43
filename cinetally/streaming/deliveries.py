"""Streaming jobs over the delivery log, deduplicated by ``line_id`` with no limit on lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    flatten,
    get,
    pmod,
    posexplode,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from cinetally.functions.periods import (
    LATE_AFTER_HOURS,
    is_late_arrival,
    to_utc_date,
    utc_midnight,
)
from cinetally.jobs.deliveries import LINE_COLUMNS
from cinetally.operators.counts import DEFAULT_THRESHOLD, count_by, filter_counts_above
from cinetally.operators.ingest import (
    filter_malformed,
    filter_well_formed,
    parse_movies,
)
from cinetally.operators.ranking import first_per_group, top_k_per_group
from cinetally.operators.terms import genre_occurrences, word_occurrences
from cinetally.sources.batches import SNAPSHOT_INTERVAL, BatchTable
from cinetally.streaming.base import StreamJob, append_to, for_each_batch, merge_into
from cinetally.streaming.copies import deduplicate_stream


class CatalogIngest(StreamJob):
    """Append well-formed lines to the typed ``movies`` table and the rest to ``quarantine``."""

    def __init__(self, deliveries: DataFrame, output: str) -> None:
        super().__init__(deliveries.sparkSession, output)
        self._movies = _parse_deduplicated_movies(deliveries, "provider", "sent_at")
        malformed = filter_malformed(deliveries.select(*LINE_COLUMNS))
        self._malformed = deduplicate_stream(malformed, "line_id")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "movies": append_to(self._movies, f"{self.output}/movies"),
            "quarantine": append_to(self._malformed, f"{self.output}/quarantine"),
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._movies.schema).parquet(
            f"{self.output}/movies"
        )


class DailyGenreArrivals(StreamJob):
    """Count delivered genres per UTC send date, with separate on-time and late counts.

    A line is late if it arrived more than ``late_after_hours`` after it was sent. A line with a
    null ``sent_at`` counts as on time, on its arrival date. Late lines update past dates.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        output: str,
        late_after_hours: int = LATE_AFTER_HOURS,
    ) -> None:
        super().__init__(deliveries.sparkSession, output)
        self._deliveries = deliveries
        self._late_after_hours = late_after_hours
        schema = "sent_date date, genre string, on_time_n bigint, late_n bigint"
        self._table = BatchTable(
            self.spark, f"{output}/counts", schema, self._newest_counts
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        is_late = is_late_arrival(
            col("sent_at"), col("received_at"), self._late_after_hours
        )
        counts = (
            genre_occurrences(
                _parse_deduplicated_movies(self._deliveries, "sent_at", "received_at")
            )
            .groupBy(
                to_utc_date(coalesce("sent_at", "received_at")).alias("sent_date"),
                "genre",
            )
            .agg(
                count_if(~is_late).alias("on_time_n"), count_if(is_late).alias("late_n")
            )
        )
        return {"counts": merge_into(self._table, counts)}

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _newest_counts(totals: DataFrame) -> DataFrame:
        """Return the latest counts per date and genre; totals never decrease, so take the max."""
        return totals.groupBy("sent_date", "genre").agg(
            F.max("on_time_n").alias("on_time_n"), F.max("late_n").alias("late_n")
        )


class TrendingWords(StreamJob):
    """Maintain the top ``k`` title words by count per sliding window of ``days`` UTC send dates.

    Counts never decrease, so a word can enter a ranking only in a batch that increases its count.
    Each batch therefore ranks only its updated counts together with the published top ``k``.
    """

    def __init__(
        self, deliveries: DataFrame, output: str, days: int = 7, k: int = 10
    ) -> None:
        super().__init__(deliveries.sparkSession, output)
        self._deliveries = deliveries
        self._days = days
        self._k = k
        schema = "window_start timestamp, word string, n bigint, word_rank bigint"
        self._table = BatchTable(
            self.spark, f"{output}/rankings", schema, self._merge_rankings
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        # One state row holds a word's counts for all windows that start in the same bucket of days
        # (the "stretch" column). An occurrence then updates at most two rows, not one per window.
        days, day = self._days, col("day")
        bucket_start = day - pmod(day, days)
        offset = day - col("stretch")
        window_counts = [
            count_if(offset.between(start, start + days - 1)) for start in range(days)
        ]
        with_sent_at = self._deliveries.filter(col("sent_at").isNotNull())
        with_day = with_sent_at.withColumn(
            "day", unix_date(to_utc_date(col("sent_at")))
        )
        totals = (
            word_occurrences(_parse_deduplicated_movies(with_day, "day", only="title"))
            .withColumn("stretch", explode(array(bucket_start - days, bucket_start)))
            # No window starting in the previous bucket covers the last day of the current one.
            .filter(offset < 2 * days - 1)
            .groupBy("stretch", "word")
            .agg(array(*window_counts).alias("counts"))
        )
        return {"rankings": merge_into(self._table, totals, self._rank_changed)}

    def read(self) -> DataFrame:
        return self._table.read()

    def _rank_changed(self, totals: DataFrame) -> DataFrame:
        start_date = date_from_unix_date(col("stretch") + col("offset"))
        return self._leaders(
            totals.select("stretch", "word", posexplode("counts").alias("offset", "n"))
            .filter(col("n") > 0)
            .select(utc_midnight(start_date).alias("window_start"), "word", "n")
        )

    def _merge_rankings(self, rankings: DataFrame) -> DataFrame:
        return self._leaders(
            rankings.groupBy("window_start", "word").agg(F.max("n").alias("n"))
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts, ["window_start"], [desc("n"), "word"], self._k, "word_rank"
        )


class ThresholdCrossings(StreamJob):
    """Publish each word whose count exceeds the report threshold, with the line that crossed it.

    Occurrences are ordered by ``received_at`` and ``line_id``, not by processing order. The job
    stores each word's count and earliest ``threshold + 1`` occurrences, which is enough to correct
    the crossing when an earlier line arrives out of order.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        output: str,
        threshold: int = DEFAULT_THRESHOLD,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        super().__init__(deliveries.sparkSession, output)
        self._deliveries = deliveries
        self._threshold = max(threshold, 0)
        self._words = BatchTable(
            self.spark,
            f"{output}/words",
            "word string, n bigint, earliest array<struct<received_at timestamp, line_id bigint>>",
            self._merge_summaries,
            snapshot_every,
        )
        self._crossings = BatchTable(
            self.spark,
            f"{output}/crossings",
            "word string, first_seen_at timestamp, crossed_at timestamp, "
            "crossed_line_id bigint, n bigint",
            lambda crossings: first_per_group(crossings, ["word"], [desc("n")]),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        occurrences = word_occurrences(
            _parse_deduplicated_movies(self._deliveries, "received_at")
        )
        occurrences = occurrences.select("word", "received_at", "line_id")
        return {"crossings": for_each_batch(occurrences, self._publish)}

    def read(self) -> DataFrame:
        return self._crossings.read()

    def _publish(self, batch_id: int, occurrences: DataFrame) -> None:
        counts = count_by(occurrences, "word")
        order_cols = ["received_at", "line_id"]
        earliest = (
            top_k_per_group(
                occurrences, ["word"], order_cols, self._threshold + 1, "place"
            )
            .groupBy("word")
            .agg(sort_array(collect_list(struct(*order_cols))).alias("earliest"))
        )
        self._words.add(batch_id, counts.join(earliest, "word"))

        updated_words = self._words.read(keys=counts.select("word"))
        crossing = get("earliest", self._threshold)
        crossings = filter_counts_above(updated_words, self._threshold).select(
            "word",
            get("earliest", 0).received_at.alias("first_seen_at"),
            crossing.received_at.alias("crossed_at"),
            crossing.line_id.alias("crossed_line_id"),
            "n",
        )
        self._crossings.add(batch_id, crossings)

    def _merge_summaries(self, summaries: DataFrame) -> DataFrame:
        """Merge each word's summaries; it has one small row per batch since the last snapshot."""
        sorted_occurrences = sort_array(flatten(collect_list("earliest")))
        return summaries.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.slice(sorted_occurrences, 1, self._threshold + 1).alias("earliest"),
        )


def _parse_deduplicated_movies(
    deliveries: DataFrame, *extra_cols: str, only: str | None = None
) -> DataFrame:
    """Parse well-formed lines and deduplicate them by ``line_id``.

    If ``only`` names a parsed column, that column is shuffled instead of the whole line.
    """
    lines = filter_well_formed(deliveries).select("line_id", *extra_cols, "value")
    if only is not None:
        return deduplicate_stream(
            parse_movies(lines).select("line_id", *extra_cols, only), "line_id"
        )
    return parse_movies(deduplicate_stream(lines, "line_id"))
