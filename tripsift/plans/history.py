"""The trip table as it was known at any past moment.

Two times matter for a trip: when it took place, and when the feed delivered it. The history stores
facts, each with the time of its first delivery: a trip was charged, or a trip was refunded. Facts
are only ever added, so a delivery touches nothing that is stored, and applying it again, or applying it
after a stop halfway, adds only what is missing. A trip's status at any moment follows from its facts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.operators.cleaning import drop_null_nan, valid_trips
from tripsift.plans.charges import refunds_as_trips
from tripsift.schema import CONFORMED, PICKUP, TRIP_COLUMNS
from tripsift.sources.trips import conform_column

DELIVERED = "delivered_at"
FACTS = ", ".join(f"{c} {t}" for c, t in TRIP_COLUMNS.items()) + ", refund boolean, known timestamp, pickup_month string"


def conformed_feed(feed: DataFrame) -> DataFrame:
    """The ten trip columns in their declared types, with the time of delivery."""
    types = {f.name: f.dataType.simpleString() for f in feed.schema.fields}
    return feed.select(*[conform_column(c, types[c], t) for c, t in TRIP_COLUMNS.items()], F.col(DELIVERED).cast("timestamp"))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each distinct valid trip, and each refund as the trip that it reverses, with the time from
    which it is ``known``."""
    trips = valid_trips(refunds_as_trips(drop_null_nan(feed)))
    return trips.groupBy(*CONFORMED, "refund").agg(F.min(DELIVERED).alias("known"))


class TripHistory:
    """Facts stored by pickup month under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def facts(self) -> DataFrame:
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], FACTS)
        return stored.withColumn("pickup_month", F.col("pickup_month").cast("string"))

    def add(self, delivery: DataFrame) -> None:
        """Add what a delivery of conformed rows says that wasn't known as early before. Only the stored
        months that it touches are read."""
        new = first_deliveries(delivery).withColumn("pickup_month", F.date_format(PICKUP, "yyyy-MM")).checkpoint()
        months = [r[0] for r in new.select("pickup_month").distinct().collect()]  # Bounded by the calendar.
        if not months:
            return
        keys = [*CONFORMED, "refund"]
        stored = self.facts().where(F.col("pickup_month").isin(months)).groupBy(*keys).agg(F.min("known").alias("before"))
        unknown = new.join(stored, keys, "left").where("before IS NULL OR known < before").drop("before")
        unknown.write.mode("append").partitionBy("pickup_month").parquet(self.path)

    def statuses(self) -> DataFrame:
        """One row per trip and status it has had, ``charged`` or ``refunded``, with ``known_from`` and
        ``known_to`` (excluded; null if the status still holds)."""
        refund = F.col("refund")
        times = self.facts().groupBy(*CONFORMED).agg(
            F.min(F.when(~refund, F.col("known"))).alias("charged"), F.min(F.when(refund, F.col("known"))).alias("refunded")
        )
        nothing = F.lit(None).cast("timestamp")

        def status(name: str, start: F.Column, end: F.Column) -> F.Column:
            return F.struct(F.lit(name).alias("status"), start.alias("known_from"), end.alias("known_to"))

        charged = F.when(F.coalesce(F.col("refunded") > F.col("charged"), F.lit(True)), status("charged", F.col("charged"), F.col("refunded")))
        refunded = F.when(F.col("refunded").isNotNull(), status("refunded", F.greatest("charged", "refunded"), nothing))
        held = times.where("charged IS NOT NULL").select(*CONFORMED, F.explode(F.array_compact(F.array(charged, refunded))).alias("s"))
        return held.select(*CONFORMED, "s.*")

    def as_of(self, moment: datetime) -> DataFrame:
        """The trips known at a moment, with their status then."""
        then = F.lit(moment)
        return self.statuses().where((F.col("known_from") <= then) & (F.col("known_to").isNull() | (F.col("known_to") > then))).select(*CONFORMED, "status")
