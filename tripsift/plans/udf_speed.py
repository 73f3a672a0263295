"""The cleaning job with the speed computed by user-supplied Python code.

The user function takes ``(trip_distance, duration_sec)`` for one trip and returns the
speed or ``None``. It runs in Arrow batches (one Python call per row inside a vectorised
UDF, not one round trip per row), after the joins, exactly once per surviving row: the UDF
is marked nondeterministic so the optimizer neither copies it into the filter nor pushes
it below the joins and the distinct.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.session import ship_by_value

SpeedFunction = Callable[[float | None, int | None], float | None]

SPEED_CAP_MPH = 100.0


def python_speed(distance: float | None, duration_sec: int | None) -> float | None:
    """Guarded speed in plain Python: None for a missing or non-positive input or a speed
    above 100 mph; otherwise Python's ``round(speed, 4)`` (exact value, ties to even)."""
    if distance is None or duration_sec is None:
        return None
    if distance <= 0 or duration_sec <= 0:
        return None
    mph = distance / (duration_sec / 3600.0)
    if mph > SPEED_CAP_MPH:
        return None
    return round(mph, 4)


def speed_udf(fn: SpeedFunction = python_speed):
    """A nondeterministic pandas UDF applying ``fn`` to each (distance, duration) pair."""
    ship_by_value(fn)

    def apply(distance, duration):
        import pandas as pd

        out = []
        for d, t in zip(distance.tolist(), duration.tolist()):
            d = None if d is None or (isinstance(d, float) and math.isnan(d)) else d
            t = None if t is None or (isinstance(t, float) and math.isnan(t)) else int(t)
            out.append(fn(d, t))
        return pd.Series(pd.array(out, dtype="Float64"))

    return F.pandas_udf(apply, "double").asNondeterministic()


def udf_speed_step(fn: SpeedFunction = python_speed) -> Callable[[DataFrame], DataFrame]:
    """A speed step for the cleaning job that calls ``fn`` once per surviving row."""
    udf = speed_udf(fn)

    def step(df: DataFrame) -> DataFrame:
        with_speed = df.withColumn("avg_speed_mph", udf(F.col("trip_distance"), F.col("duration_sec")))
        return with_speed.where(F.col("avg_speed_mph").isNotNull())

    return step
