"""Column expressions for release years, decades, UTC dates and late arrivals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

# Sentinel year used in reports for movies whose year cannot be parsed.
UNKNOWN_YEAR = "0"
# A delivered line is late if it took longer than this to arrive.
LATE_AFTER_HOURS = 24

_SECONDS_PER_DAY = 24 * 60 * 60


def known_year(year: Column) -> Column:
    """Parse a four-digit year string from 1800 to 2099 as an integer; otherwise return null."""
    return when(year.rlike(r"\A(?:18|19|20)\d\d\z"), year.try_cast("int"))


def to_decade(year: Column) -> Column:
    """Round ``year`` down to the start of its decade."""
    return year - year % 10


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC on ``date``, regardless of the session time zone."""
    return timestamp_seconds(unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def is_late_arrival(
    sent_at: Column, received_at: Column, hours: int = LATE_AFTER_HOURS
) -> Column:
    """Check whether the delivery delay exceeds ``hours``. False if either timestamp is null."""
    delay_micros = unix_micros(received_at) - unix_micros(sent_at)
    return (delay_micros > hours * 60 * 60 * 1_000_000).eqNullSafe(True)
