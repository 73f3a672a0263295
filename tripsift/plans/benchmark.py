"""Timing the speed computation: built-in expression against user code.

Both sums run over the same materialised two columns of the written trips, so the timings
compare the expressions alone, not the scan.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.functions.speed import guarded_speed, native_speed
from tripsift.plans.udf_speed import SpeedFunction, speed_udf


@dataclass(frozen=True)
class SpeedSums:
    trip_rows: int
    native_sum: float | None
    guarded_sum: float | None
    native_s: float
    guarded_s: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.trip_rows, self.native_sum, self.guarded_sum)],
            "trip_rows bigint, native_sum double, guarded_sum double",
        )


def _timed_sum(df: DataFrame, expr) -> tuple[float | None, float]:
    start = time.perf_counter()
    value = df.select(expr.alias("speed")).agg(F.sum("speed")).first()[0]
    return value, round(time.perf_counter() - start, 3)


def speed_sum_benchmark(trips: DataFrame, user_fn: SpeedFunction | None = None) -> SpeedSums:
    """Sum the unguarded built-in speed and the guarded speed over ``trips``, timing each.

    The guarded speed comes from ``user_fn`` through a vectorised UDF when given (the
    user-code path), else from the built-in exact expression. The two columns are
    persisted (memory, spilling to disk) and counted once before timing.
    """
    base = trips.select("trip_distance", "duration_sec").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = base.count()
        d, t = F.col("trip_distance"), F.col("duration_sec")
        native, native_s = _timed_sum(base, native_speed(d, t))
        guarded_expr = speed_udf(user_fn)(d, t) if user_fn is not None else guarded_speed(d, t)
        guarded, guarded_s = _timed_sum(base, guarded_expr)
    finally:
        base.unpersist()
    return SpeedSums(rows, native, guarded, native_s, guarded_s)
