"""Distinct routes of any span of dates, without reading the trips again.

Most routes are served on many days, so the counts of single days can't be added up. Each delivery
of trips therefore stores one small sketch of its routes per pickup date, and the sketches of a span
are merged when it is asked for. A sketch takes 16 kB at most, however many trips it has seen.
Merging counts no route twice, so a delivery that is added again changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A standard error of 0.8%.
SKETCH_BITS = 14
SPAN = ["first_date", "last_date"]


class RouteSketches:
    """Sketches of the served zone pairs per pickup date, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, trips: DataFrame) -> None:
        """Store the sketches of cleaned trips. Each task sends one sketch per date to the shuffle."""
        route = F.xxhash64("PULocationID", "DOLocationID")
        per_date = trips.groupBy(F.col("pickup_date").cast("date").alias("date")).agg(F.hll_sketch_agg(route, F.lit(SKETCH_BITS)).alias("routes"))
        per_date.write.mode("append").parquet(self.path)

    def stored(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], "date date, routes binary")

    def distinct_routes(self, spans: DataFrame) -> DataFrame:
        """Estimated distinct routes of each span from ``first_date`` to ``last_date``, both included;
        0 if it has no trips. Spans may overlap; one that is null or ends before it begins is left out."""
        asked = spans.select(*[F.col(c).cast("date").alias(c) for c in SPAN]).where("first_date <= last_date").distinct()
        days = asked.withColumn("date", F.explode(F.sequence(*SPAN)))
        merged = days.join(self.stored(), "date", "left").groupBy(*SPAN).agg(F.hll_union_agg("routes").alias("routes"))
        return merged.select(*SPAN, F.coalesce(F.hll_sketch_estimate("routes"), F.lit(0)).cast("bigint").alias("distinct_routes"))

    def trailing(self, lengths: Sequence[int]) -> DataFrame:
        """Estimated distinct routes of the last so many days, for each date with trips."""
        last = F.col("date")
        length = F.explode(F.array(*map(F.lit, lengths)))
        spans = self.stored().select("date").distinct().select("date", length.alias("days")).select(F.date_sub(last, F.col("days") - 1).alias("first_date"), last.alias("last_date"))
        days = (F.date_diff("last_date", "first_date") + 1).cast("bigint").alias("days")
        return self.distinct_routes(spans).select(*[F.col(c).cast("string").alias(c) for c in SPAN], days, "distinct_routes")
