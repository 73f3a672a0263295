"""Closing each pickup date's revenue while the trip feed streams in.

A date stays open for ``OPEN_DAYS`` after its end. Until then its trips may be delivered again and may
be refunded, in either order, so the stream remembers them: by date, and within a date by buckets of
trips, so that a busy date is spread over many tasks. Whenever a bucket changes, its new sums are
written. When the feed's clock passes the closing time, the last sums are written as closed and
the bucket is forgotten. Later deliveries for the date don't enter the sums; they are set aside.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripsift.functions.time import pickup_date
from tripsift.operators.cleaning import drop_null_nan, valid_trips
from tripsift.plans.charges import refunds_as_trips
from tripsift.schema import CONFORMED, PICKUP, TRIP_COLUMNS
from tripsift.session import ship_by_value, use_utc
from tripsift.sources.trips import conform_column
from tripsift.streaming.trips import drain

DELIVERED = "delivered_at"
OPEN_DAYS = 30
BUCKETS = 8
# A trip or its refund, or both, by a hash of all columns.
KNOWN = np.dtype([("trip", "<i8"), ("total", "<f8"), ("charged", "?"), ("refunded", "?")])
SUMS = "pickup_date string, bucket int, version long, closed boolean, trip_count long, refunded_trips long, net_revenue double"


def feed_stream(spark: SparkSession, folder: str, files: Sequence[str]) -> DataFrame:
    """The named files (or folders of files) in a folder as one stream of conformed trips with their time of delivery.
    Files may be added to the names when a query is started again."""
    use_utc(spark)
    schema = spark.read.parquet(f"{folder}/{files[0]}").schema
    raw = spark.readStream.schema(schema).parquet(f"{folder}/{{{','.join(files)}}}")
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    return raw.select(F.col(DELIVERED).cast("timestamp"), *[conform_column(c, types[c], t) for c, t in TRIP_COLUMNS.items()])


def _dated(feed: DataFrame) -> DataFrame:
    day = F.to_date(PICKUP)
    return feed.withColumns({"pickup_date": pickup_date(F.col(PICKUP)), "closes": F.date_add(day, OPEN_DAYS + 1).cast("timestamp")})


def late_deliveries(feed: DataFrame) -> DataFrame:
    """Rows that arrive when their pickup date has closed."""
    return _dated(feed).where(F.col(DELIVERED) >= F.col("closes"))


def _remember(known: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """Add rows to what is known of a bucket; a repeated row adds nothing."""
    new = np.zeros(len(rows), KNOWN)
    new["trip"], new["total"] = rows["trip"], rows["total_amount"]
    new["refunded"] = rows["refund"]
    new["charged"] = ~new["refunded"]
    both = np.concatenate([known, new])
    both = both[np.argsort(both["trip"], kind="stable")]
    first = np.flatnonzero(np.diff(both["trip"], prepend=both["trip"][:1] - 1))
    merged = both[first]
    for flag in ("charged", "refunded"):
        merged[flag] = np.logical_or.reduceat(both[flag], first)
    return merged


def _sums(key: tuple, version: int, closed: bool, known: np.ndarray) -> pd.DataFrame:
    kept = known["charged"] & ~known["refunded"]
    counts = int(known["charged"].sum()), int((known["charged"] & known["refunded"]).sum())
    row = (key[0], key[1], version, closed, *counts, math.fsum(known["total"][kept]))
    return pd.DataFrame([row], columns=[c.split()[0] for c in SUMS.split(", ")])


def _update(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    version, packed = state.get if state.exists else (0, b"")
    known = np.frombuffer(packed, KNOWN)
    if state.hasTimedOut:
        state.remove()
        yield _sums(key, version + 1, True, known)
        return
    for rows in batches:
        closes = rows["closes"].iloc[0]
        known = _remember(known, rows)
    state.update((version + 1, known.tobytes()))
    state.setTimeoutTimestamp(max(int(closes), state.getCurrentWatermarkMs() + 1))
    yield _sums(key, version + 1, False, known)


def revenue_changes(feed: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The sums of each date and bucket, whenever they change and when the date closes."""
    ship_by_value(_update)
    # Deliveries of one moment may come in several batches, hence the second.
    rows = _dated(drop_null_nan(feed.withWatermark(DELIVERED, "1 second"))).where(F.col(DELIVERED) < F.col("closes"))
    trips = valid_trips(refunds_as_trips(rows)).withColumn("trip", F.xxhash64(*CONFORMED))
    bucket = F.pmod(F.col("trip"), F.lit(buckets)).cast("int")
    slim = trips.select(DELIVERED, "pickup_date", bucket.alias("bucket"), F.unix_millis("closes").alias("closes"), "trip", "total_amount", "refund")
    return slim.groupBy("pickup_date", "bucket").applyInPandasWithState(
        _update, SUMS, "version long, known binary", "append", GroupStateTimeout.EventTimeTimeout
    )


def run_revenue_stream(spark: SparkSession, folder: str, files: Sequence[str], output: str) -> None:
    """Take in what the named feed files hold beyond what was taken in before. Sums go to
    ``changes`` and late rows to ``late`` under ``output``; a stopped run goes on where it stopped."""
    feed = feed_stream(spark, folder, files)
    for name, rows in (("changes", revenue_changes(feed)), ("late", late_deliveries(feed))):
        drain(spark, rows.writeStream.format("parquet").option("path", f"{output}/{name}"), f"{output}/_checkpoints/{name}")


def revenue_by_date(changes: DataFrame, clock: datetime) -> DataFrame:
    """Each date's revenue from the latest sums of its buckets. ``clock`` is the highest time of
    delivery so far: dates that close until then are closed."""
    latest = changes.groupBy("pickup_date", "bucket").agg(F.max_by(F.struct("trip_count", "refunded_trips", "net_revenue"), "version").alias("s"))
    sums = latest.groupBy("pickup_date").agg(*[F.sum(f"s.{c}").alias(c) for c in ("trip_count", "refunded_trips", "net_revenue")])
    closes = F.date_add(F.to_date("pickup_date"), OPEN_DAYS + 1).cast("timestamp")
    return sums.where("trip_count > 0").select(
        "pickup_date", (closes <= F.lit(clock)).alias("closed"), "trip_count", "refunded_trips", "net_revenue"
    )
