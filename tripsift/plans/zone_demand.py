"""Zones over longer times: travel times by chains of trips, and lasting changes of demand."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.session import ship_by_value

LEAST_TRIPS = 5
# More than the links of any chain.
WAY = 1 << 20
SHORTEST_SPAN = 14
# What a span costs, in units of the usual variance between weeks.
SPAN_COST = 30


def travel_times(trips: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """The fastest chain of typical trips between any two zones that are connected.

    Chains that have just got faster are extended by one link at a time, until none gets faster. The
    tables have one row per pair of zones at most, however many trips there are.
    """
    # The median keeps one count per duration, and a trip lasts six hours at most.
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_sec)").cast("bigint")
    pairs = trips.where("PULocationID <> DOLocationID").groupBy(F.col("PULocationID").alias("from_id"), F.col("DOLocationID").alias("to_id"))
    links = pairs.agg(F.count("*").alias("trips"), median.alias("direct_sec")).where(F.col("trips") >= least).drop("trips").checkpoint()
    # Seconds and number of links in one number, so that the faster chain is less, then the shorter one.
    best = links.select("from_id", "to_id", (F.col("direct_sec") * WAY + 1).alias("way"))
    steps = best.toDF("via", "end", "step")
    faster = best
    while not faster.isEmpty():
        longer = faster.join(steps, (F.col("to_id") == F.col("via")) & (F.col("from_id") != F.col("end")))
        extended = longer.groupBy("from_id", F.col("end").alias("to_id")).agg(F.min(F.col("way") + F.col("step")).alias("new"))
        improved = extended.join(best, ["from_id", "to_id"], "left").where("way IS NULL OR new < way")
        faster = improved.select("from_id", "to_id", F.col("new").alias("way")).checkpoint()
        best = best.union(faster).groupBy("from_id", "to_id").agg(F.min("way").alias("way")).checkpoint()
    return best.join(links, ["from_id", "to_id"], "left").select(
        "from_id", "to_id", "direct_sec", F.floor(F.col("way") / WAY).cast("bigint").alias("fastest_sec"), (F.col("way") % WAY).cast("int").alias("links")
    )


def best_spans(counts: list[int], shortest: int = SHORTEST_SPAN) -> list[int]:
    """Where spans of nearly constant demand begin. ``counts`` has one number per day, for more than a week.

    A span costs the squared differences to its mean for each weekday, and a fixed sum. The cheapest split
    is found from the end; all numbers are whole, so equal costs are seen as equal.
    """
    n = len(counts)
    scale = math.lcm(*range(1, n // 7 + 2), 2 * (n - 7))
    weekly = sum((a - b) ** 2 for a, b in zip(counts[7:], counts))
    fixed = SPAN_COST * max(weekly * scale // (2 * (n - 7)), scale)
    best: list[tuple | None] = [None] * n + [(0, 0, ())]
    for start in range(n - shortest, -1, -1):
        squares, parts = 0, [(0, 0, 0)] * 7
        for end in range(start + 1, n + 1):
            x = counts[end - 1]
            days, total, share = parts[end % 7]
            days, total = days + 1, total + x
            parts[end % 7] = (days, total, scale // days * total**2)
            squares += scale * x * x - parts[end % 7][2] + share
            if end - start >= shortest and best[end] is not None:
                cost, spans, starts = best[end]
                option = (cost + fixed + squares, spans + 1, (start, *starts))
                best[start] = min(best[start] or option, option)
    return list(best[0][2]) if best[0] else [0]


def demand_shifts(trips: DataFrame, first: str, end: str) -> DataFrame:
    """Per pickup zone, the spans of dates (from ``first``, before ``end``) in which its level of
    demand stayed the same, with the mean number of trips a day.

    Spark counts the trips; a zone's counts, one per date, are then split in one place.
    """
    begin = date.fromisoformat(first)
    n = (date.fromisoformat(end) - begin).days
    counted = trips.where((F.col("pickup_date") >= first) & (F.col("pickup_date") < end)).groupBy("PULocationID", "pickup_date").agg(F.count("*").alias("trips"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [0] * n
        for day, trips_ in zip(rows["pickup_date"], rows["trips"]):
            counts[(date.fromisoformat(day) - begin).days] = int(trips_)
        starts = best_spans(counts)
        found = [
            (rows["PULocationID"].iloc[0], str(begin + timedelta(a)), str(begin + timedelta(b - 1)), sum(counts[a:b]) / (b - a))
            for a, b in zip(starts, [*starts[1:], n])
        ]
        return pd.DataFrame(found, columns=["PULocationID", "first_date", "last_date", "mean_trips"])

    ship_by_value(best_spans)
    return counted.groupBy("PULocationID").applyInPandas(split, "PULocationID bigint, first_date string, last_date string, mean_trips double")
