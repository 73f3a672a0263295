"""Average trip speed in miles per hour.

The guarded speed is the one the cleaned trips carry: null unless distance and duration are
both positive, null above 100 mph (tested before rounding), otherwise rounded to four
decimals by the exact binary value of the double with ties to even (the rounding of
Python's ``round(x, 4)``). Spark's ``round`` and ``bround`` round the shortest decimal text
of a double instead, which differs on about one pair in 400, so the rounding is built
from exact floating-point steps:

* ``y = v * 1e4`` and ``k = floor(y)``; the fraction ``y - k`` decides unless it is 0.5.
* At 0.5 the product may have been rounded onto the tie. Veltkamp's split of ``v`` into
  ``hi + lo`` (Dekker, 1971) recovers the exact rounding error ``err`` of the product:
  round up if ``err > 0``, down if ``err < 0``, to even if it is 0.
* ``k / 1e4`` is then the double nearest the decimal result, as IEEE division of two
  exact integers is correctly rounded.

The fixed-point form ``k`` (speed x 10000 as an integer) sums exactly, so means built on it
do not depend on summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEED_CAP_MPH = 100.0
SECONDS_PER_HOUR = 3600.0
SCALE = 10000.0
# Veltkamp splitting constant 2**27 + 1 for IEEE doubles.
SPLITTER = 134217729.0


def raw_speed(distance: Column, duration_sec: Column) -> Column:
    """``distance / (duration_sec / 3600.0)`` in double arithmetic, in that order; null
    instead of a division by zero."""
    hours = F.try_divide(duration_sec.cast("double"), F.lit(SECONDS_PER_HOUR))
    return F.try_divide(distance.cast("double"), hours)


def python_round_e4(v: Column) -> Column:
    """``round(v, 4) * 10000`` as an exact integer (bigint), rounding the exact binary value
    of ``v`` half to even. Valid for finite ``v`` with ``|v| * 1e4 < 2**52``."""
    y = v * F.lit(SCALE)
    k = F.floor(y)
    frac = y - k
    c = v * F.lit(SPLITTER)
    hi = c - (c - v)
    lo = v - hi
    err = (hi * F.lit(SCALE) - y) + lo * F.lit(SCALE)
    odd = F.pmod(k, F.lit(2)) == 1
    up = (frac > 0.5) | ((frac == 0.5) & ((err > 0) | ((err == 0) & odd)))
    return (k + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def guarded_speed_e4(distance: Column, duration_sec: Column) -> Column:
    """The guarded speed x 10000 as a bigint, or null where the guarded speed is null."""
    v = raw_speed(distance, duration_sec)
    ok = (
        distance.isNotNull()
        & duration_sec.isNotNull()
        & (distance > 0)
        & (duration_sec > 0)
        & (v <= F.lit(SPEED_CAP_MPH))
    )
    return F.when(ok, python_round_e4(v))


def guarded_speed(distance: Column, duration_sec: Column) -> Column:
    """The guarded, exactly rounded speed in mph (double), or null."""
    return fixed_to_speed(guarded_speed_e4(distance, duration_sec))


def fixed_to_speed(e4: Column) -> Column:
    """Speed from its fixed-point form: the double nearest ``e4 / 10000``."""
    return e4.cast("double") / F.lit(SCALE)


def speed_e4(speed: Column) -> Column:
    """A four-decimal speed x 10000 rounded to the nearest integer, as bigint."""
    return F.round(speed * F.lit(SCALE)).cast("bigint")


def native_speed(distance: Column, duration_sec: Column) -> Column:
    """The unguarded built-in speed: no cap, rounded to 4 decimals half away from zero on
    the shortest decimal text of the double (Spark's ``round``)."""
    return F.round(raw_speed(distance, duration_sec), 4)
