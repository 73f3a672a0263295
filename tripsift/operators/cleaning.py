"""The cleaning rules, each a ``DataFrame -> DataFrame`` step.

Order matters and follows the job: conform types, drop incomplete rows, keep one copy of
each distinct trip, compute the duration, keep physically possible trips, add time
features, attach zones, compute the guarded speed and drop trips without one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsift.functions.speed import fixed_to_speed, guarded_speed_e4, raw_speed
from tripsift.functions.time import duration_seconds, pickup_date, pickup_dow, pickup_hour
from tripsift.schema import CLEAN_TRIP_COLUMNS, CONFORMED, DOUBLE_COLUMNS, DROPOFF, PICKUP

# Bounds of a physically possible trip.
MAX_DISTANCE_MILES = 200.0  # exclusive
MAX_DURATION_SEC = 6 * 3600  # inclusive


def is_complete(columns: list[str] = CONFORMED) -> Column:
    """True when none of the columns is null and no double among them is NaN.
    Infinity is a value and passes."""
    checks = [F.col(c).isNotNull() for c in columns]
    checks += [~F.isnan(F.col(c)) for c in columns if c in DOUBLE_COLUMNS]
    return reduce(lambda a, b: a & b, checks)


def drop_null_nan(conformed: DataFrame) -> DataFrame:
    """Remove rows with a null in any of the ten columns or a NaN in any double."""
    return conformed.where(is_complete())


def dedup_trips(complete: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """One copy of each distinct ten-column row, with the ``added`` columns of one of its copies.

    A distinct is an aggregation on all ten columns; its partial aggregation runs before
    the shuffle, so a row repeated many times is collapsed inside each map task and a hot
    group of copies never crosses the network more than once per task.
    """
    return complete.select(*CONFORMED, *added).dropDuplicates(CONFORMED)


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``duration_sec``: floored epoch seconds of dropoff minus those of pickup."""
    return df.withColumn("duration_sec", duration_seconds(F.col(PICKUP), F.col(DROPOFF)))


def distance_ok() -> Column:
    d = F.col("trip_distance")
    return (d > 0) & (d < MAX_DISTANCE_MILES)


def duration_ok() -> Column:
    t = F.col("duration_sec")
    return (t > 0) & (t <= MAX_DURATION_SEC)


def fare_ok() -> Column:
    return F.col("fare_amount") >= 0


def total_ok() -> Column:
    return F.col("total_amount") >= 0


def is_valid() -> Column:
    """Distance in (0, 200), duration in 1..21600 s, fare and total not negative."""
    return distance_ok() & duration_ok() & fare_ok() & total_ok()


def valid_trips(distinct: DataFrame) -> DataFrame:
    """Add the duration and keep physically possible trips with non-negative money."""
    return with_duration(distinct).where(is_valid())


def with_time_features(df: DataFrame) -> DataFrame:
    """Add pickup date text, hour of day and day of week (1 Sunday .. 7 Saturday)."""
    ts = F.col(PICKUP)
    return (
        df.withColumn("pickup_date", pickup_date(ts))
        .withColumn("pickup_hour", pickup_hour(ts))
        .withColumn("pickup_dow", pickup_dow(ts))
    )


def speed_too_high() -> Column:
    """The unrounded speed exceeds the cap."""
    return raw_speed(F.col("trip_distance"), F.col("duration_sec")) > F.lit(100.0)


def with_guarded_speed(df: DataFrame) -> DataFrame:
    """Add ``avg_speed_mph`` (guarded, exactly rounded) and drop trips where it is null."""
    e4 = guarded_speed_e4(F.col("trip_distance"), F.col("duration_sec"))
    return df.withColumn("avg_speed_mph", fixed_to_speed(e4)).where(
        F.col("avg_speed_mph").isNotNull()
    )


def project_clean(df: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """The seventeen output columns of the cleaned trips, in order, then the ``added`` ones."""
    return df.select(*CLEAN_TRIP_COLUMNS, *added)
