"""Where and when cabs are in use: next pickups, trips under way at once, and busy spells.

All of these order trips by time. No zone or date is one task: times are cut into blocks of an hour,
each block is ordered by itself, and what a block needs of the others comes from a small table with
one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsift.schema import CONFORMED, DROPOFF, PICKUP

HOUR = 3_600_000_000  # Microseconds.
DAY = 24 * HOUR
SPELL_GAP = HOUR // 6


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column))


def _block(micros: str) -> Column:
    return F.floor(F.col(micros) / HOUR).cast("long")


def next_pickups(trips: DataFrame) -> DataFrame:
    """Each trip with ``next_pickup_datetime``, the earliest pickup in its dropoff zone that isn't
    before its dropoff, and the ``wait_sec`` until then. Both are null if there is no such pickup."""
    pickups = trips.select(F.col("PULocationID").alias("zone"), _micros(PICKUP).alias("pickup")).distinct()
    ends = trips.select(F.col("DOLocationID").alias("zone"), _micros(DROPOFF).alias("moment"), F.struct(*CONFORMED).alias("trip"))
    events = ends.unionByName(pickups.withColumn("moment", F.col("pickup")), allowMissingColumns=True).withColumn("block", _block("moment"))
    # Latest first, so that a row sees all pickups from its own moment on.
    in_block = Window.partitionBy("zone", "block").orderBy(F.desc("moment")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = events.withColumn("soon", F.min("pickup").over(in_block)).where("trip IS NOT NULL")
    later = Window.partitionBy("zone").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy("zone", "block").agg(F.min("pickup").alias("first")).withColumn("later", F.min("first").over(later))
    found = ordered.join(blocks.select("zone", "block", "later"), ["zone", "block"])
    next_pickup = F.timestamp_micros(F.coalesce("soon", "later"))
    return found.select("trip.*", next_pickup.alias("next_pickup_datetime")).withColumn(
        "wait_sec", F.unix_seconds("next_pickup_datetime") - F.unix_seconds(DROPOFF)
    )


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Per date: the most trips under way at once, when that was first so, and the mean over the day.

    A trip is under way from its pickup up to, but not including, its dropoff. Every start adds one
    and every end takes one away; an hour begins with the sum of all hours before it.
    """
    spans = trips.select(_micros(PICKUP).alias("start"), _micros(DROPOFF).alias("end"))
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    parts = spans.withColumn("day", F.explode(days))
    within = F.least("end", (F.col("day") + 1) * DAY) - F.greatest("start", F.col("day") * DAY)
    means = parts.groupBy("day").agg((F.sum(within) / DAY).alias("mean_trips"))

    changes = spans.select(F.explode(F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))).alias("c"))
    # Each day has a row for its first moment, when trips from the day before may be under way.
    midnights = means.select((F.col("day") * DAY).alias("moment"), F.lit(0).alias("change"))
    moments = changes.select("c.*").union(midnights).groupBy("moment").agg(F.sum("change").alias("change")).withColumn("block", _block("moment"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # One row per hour.
    hours = moments.groupBy("block").agg(F.sum("change").alias("sum")).select("block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("block").orderBy("moment")) + F.col("carried")
    counted = moments.join(hours, "block").select(F.floor(F.col("moment") / DAY).alias("day"), F.struct(running.alias("trips"), (-F.col("moment")).alias("earliest")).alias("level"))
    peaks = counted.groupBy("day").agg(F.max("level").alias("peak"))
    return peaks.join(means, "day").select(
        F.date_format(F.timestamp_micros(F.col("day") * DAY), "yyyy-MM-dd").alias("date"),
        F.col("peak.trips").cast("bigint").alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start"),
        "mean_trips",
    )


def busy_spells(trips: DataFrame, gap: int = SPELL_GAP) -> DataFrame:
    """Spells in which a zone's pickups are at most ``gap`` microseconds apart, with their trips.

    Spells are found within each hour first; then those of a zone that are near enough to the one
    before are joined. An hour has few spells, however many trips it has.
    """
    pickups = trips.select("PULocationID", _micros(PICKUP).alias("start")).groupBy("PULocationID", "start").agg(F.count("*").alias("trips"))
    pieces = pickups.withColumns({"end": F.col("start"), "block": _block("start")})
    for keys in (["PULocationID", "block"], ["PULocationID"]):
        in_time = Window.partitionBy(*keys).orderBy("start")
        begins = F.coalesce(F.col("start") - F.lag("end").over(in_time) > gap, F.lit(True)).cast("int")
        numbered = pieces.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_time))
        pieces = numbered.groupBy(*keys, "spell").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"))
    return pieces.select(
        "PULocationID", F.timestamp_micros("start").alias("spell_start"), F.timestamp_micros("end").alias("spell_end"),
        F.col("trips").alias("trip_count"),
    )
