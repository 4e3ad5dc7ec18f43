"""Delivery data quality: provider metrics, volume anomalies and repairs for malformed lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    explode,
    lead,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    when,
)

from cinetally.functions.lines import is_malformed, is_movie
from cinetally.functions.periods import is_late_arrival, to_utc_date
from cinetally.jobs.deliveries import LINE_COLUMNS
from cinetally.operators.counts import count_by
from cinetally.sources.scratch import checkpoint

# Formatting errors with an unambiguous fix, as (name, regex pattern, replacement).
# At most one rule can make any given line well-formed.
REPAIR_RULES = (
    ("id_format", r'(?s)\A *+("?)([+-]?\d++)(?:\.0++)?\1 *+,(.*)\z', "$2,$3"),
    ("semicolons", r'\A([+-]?\d++);([^;"]*+);([^;",]*+)\z', '$1,"$2",$3'),
    ("unclosed_quote", r'\A([+-]?\d++),"([^"]*),([^",]*+)\z', '$1,"$2",$3'),
    (
        "unquoted_comma",
        r'\A([+-]?\d++),([^",]*+, [^"]* \(\d{4}\)),([^",]*+)\z',
        '$1,"$2",$3',
    ),
)


def propose_repairs(deliveries: DataFrame) -> DataFrame:
    """Return the deduplicated repairable lines with their ``repair`` and ``repaired_value``.

    Handles ids that a spreadsheet padded, quoted or formatted as decimals, semicolon delimiters,
    and titles with a missing closing quote or an unquoted comma. Every repaired line is
    well-formed. Lines with a missing field cannot be repaired and are excluded.
    """
    line = col("value")
    repaired = col("repaired_value")
    repair_map = [
        expr
        for name, pattern, replacement in REPAIR_RULES
        for expr in (lit(name), regexp_replace(line, pattern, replacement))
    ]
    return (
        deliveries.filter(is_malformed(line) | line.contains(", "))
        .select(
            *LINE_COLUMNS,
            explode(create_map(*repair_map)).alias("repair", "repaired_value"),
        )
        .filter((repaired != line) & is_movie(repaired))
        .distinct()
    )


def compute_provider_quality(deliveries: DataFrame) -> DataFrame:
    """Compute each provider's delivery volume and shares of malformed, undated and late lines."""
    lines = deliveries.select(
        "line_id",
        "provider",
        "file_name",
        is_malformed(col("value")).alias("malformed"),
        col("sent_at").isNull().alias("undated"),
        is_late_arrival(col("sent_at"), col("received_at")).alias("late"),
    ).distinct()
    quality_flags = ("malformed", "undated", "late")
    file_stats = lines.groupBy("provider", "file_name").agg(
        count("*").alias("lines"),
        *[count_if(flag).alias(flag) for flag in quality_flags],
    )
    return file_stats.groupBy("provider").agg(
        count("*").alias("file_count"),
        count_if(col("malformed") > 0).alias("rejected_files"),
        F.sum("lines").alias("line_count"),
        *[
            (F.sum(flag) / F.sum("lines")).alias(f"{flag}_share")
            for flag in quality_flags
        ],
    )


def detect_volume_anomalies(
    deliveries: DataFrame, days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Return the UTC days on which a provider's line count was unusually high or low.

    ``usual_n`` is the mean over the preceding ``days`` days. A day is anomalous if it differs from
    that mean by more than ``z_threshold`` standard deviations. Missing days are zero-filled from a
    provider's first day to the last day of the log, so a provider that stops sending is detected.
    """
    lines = deliveries.select(
        "line_id", "provider", to_utc_date(col("received_at")).alias("day")
    )
    daily_counts = checkpoint(count_by(lines.distinct(), "provider", "day"))
    # A provider has at most one row per calendar day in this window.
    day_window = Window.partitionBy("provider").orderBy("day")
    end_day = coalesce(
        date_sub(lead("day").over(day_window), 1),
        daily_counts.agg(F.max("day")).scalar(),
    )
    series = (
        daily_counts.withColumn("days", sequence("day", end_day))
        .select("provider", "n", posexplode("days").alias("days_since", "day"))
        .withColumn("n", when(col("days_since") == 0, col("n")).otherwise(0))
    )
    lookback = day_window.rowsBetween(-days, -1)
    n = col("n").cast("double")
    total = F.sum("n").over(lookback).cast("double")
    # Scale the deviation and variance to whole numbers so rounding cannot flip a borderline day.
    deviation = days * n - total
    variance = days * F.sum(n * n).over(lookback) - total * total
    is_anomaly = (count("*").over(lookback) == days) & (
        deviation * deviation > z_threshold**2 * variance
    )
    finding = when(is_anomaly, when(deviation > 0, "surge").otherwise("drop"))
    return series.select(
        "provider",
        "day",
        "n",
        (total / days).alias("usual_n"),
        finding.alias("finding"),
    ).filter(col("finding").isNotNull())
