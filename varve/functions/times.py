"""Date and timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

# Time zone that defines the date boundaries for daily loads.
INGEST_ZONE = "Asia/Bangkok"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def ingest_date(instant: Column | str = "ingested_time") -> Column:
    """Return the date of a timestamp in ``INGEST_ZONE``, aliased as ``ingest_date``."""
    return utc_date(from_utc_timestamp(instant, INGEST_ZONE)).alias("ingest_date")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)
