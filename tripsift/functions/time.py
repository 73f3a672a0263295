"""Time features of a trip. All assume the session clock is UTC (see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds between two times: each is floored to epoch seconds first, so
    08:00:00.9 to 08:00:01.1 is one second and fractions never count."""
    return (F.unix_seconds(dropoff) - F.unix_seconds(pickup)).cast("bigint")


def pickup_date(ts: Column) -> Column:
    """Calendar date as ``yyyy-MM-dd`` text."""
    return F.date_format(ts, "yyyy-MM-dd")


def pickup_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(ts).cast("bigint")


def pickup_dow(ts: Column) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(ts).cast("bigint")
