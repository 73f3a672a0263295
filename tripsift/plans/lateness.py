"""Predicting final trip counts while deliveries are still coming in.

A pickup date's trips arrive over days and weeks. From earlier dates one sees by how much counts grew
between the j-th and the next midnight after a date, and the factors of all steps to come are
multiplied onto the count so far. Every prediction uses only what had been delivered by its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsift.schema import PICKUP

RECENT_DAYS = 7
# Growth after so many days is left out.
HORIZON = 45


def _counts_by_age(trips: DataFrame, ages: int) -> DataFrame:
    """Per pickup date: how many trips were known ``age`` days after its start, for ages from 1 on."""
    delay = F.greatest(F.datediff("known", PICKUP), F.lit(0))
    daily = trips.groupBy(F.to_date(PICKUP).alias("day"), delay.alias("delay")).agg(F.count("*").alias("trips"))
    grown = daily.where(F.col("delay") < ages).withColumn("age", F.explode(F.sequence(F.col("delay") + 1, F.lit(ages))))
    return grown.groupBy("day", "age").agg(F.sum("trips").alias("known"))


def final_counts(trips: DataFrame, first: str, last: str, days: int = RECENT_DAYS, horizon: int = HORIZON) -> DataFrame:
    """For each ``as_of_date`` from ``first`` to ``last`` and each of the ``days`` dates before it: the
    trips known by then, all trips, and the predicted number.

    ``trips`` are distinct trips with the time ``known`` from; rows marked as refunds don't count.
    """
    trips = trips.where("NOT refund")
    spark = trips.sparkSession
    # Of dates before the feed began, only the late trips were delivered.
    began = trips.agg(F.to_date(F.min("known"))).first()[0]
    aged = _counts_by_age(trips, horizon).where(F.col("day") >= F.lit(began)).checkpoint()  # One row per date and age.
    later = aged.select("day", (F.col("age") - 1).alias("age"), F.col("known").alias("after"))
    # A step of growth is seen once its later count is.
    steps = later.join(aged, ["day", "age"]).withColumn("seen", F.date_add("day", F.col("age") + 1))
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("as_of"))
    growth = dates.join(steps, F.col("seen") <= F.col("as_of")).groupBy("as_of", "age").agg(F.log(F.sum("after") / F.sum("known")).alias("growth"))
    to_come = F.sum("growth").over(Window.partitionBy("as_of").orderBy(F.desc("age")))
    factors = growth.select("as_of", "age", F.exp(to_come).alias("factor"))
    asked = dates.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn("day", F.date_sub("as_of", F.col("age")))
    final = trips.groupBy(F.to_date(PICKUP).alias("day")).agg(F.count("*").alias("final"))
    joined = asked.join(aged, ["day", "age"], "left").join(factors, ["as_of", "age"], "left").join(final, "day", "left")
    known = F.coalesce("known", F.lit(0)).cast("bigint")
    return joined.select(
        F.date_format("as_of", "yyyy-MM-dd").alias("as_of_date"),
        F.date_format("day", "yyyy-MM-dd").alias("pickup_date"),
        known.alias("known_trips"),
        F.coalesce("final", F.lit(0)).cast("bigint").alias("final_trips"),
        (known * F.coalesce("factor", F.lit(1.0))).alias("predicted_trips"),
    )


def squared_errors(forecast: DataFrame) -> DataFrame:
    """The summed squared error of the predictions, beside that of the raw counts."""
    error = {c: F.sum((F.col(c) - F.col("final_trips")) ** 2).alias(c) for c in ("predicted_trips", "known_trips")}
    return forecast.agg(*error.values())
