"""User code on batches: exact values in every format, and inside the cleaning job."""

import pytest

from tests.builders import ZONES, frames, trip
from tripsift.plans.clean import clean_trips_frame
from tripsift.plans.hooks import cost_per_passenger
from tripsift.streaming import trips as streams

LARGE = 9007199254740993  # one more than a double can tell apart


def test_streams_resume_from_their_checkpoint(spark, scratch):
    """Two deliveries with a restart between them; the second repeats a trip of the first."""
    zones = frames(spark, [], ZONES)[1]

    def deliver(*trips):
        frames(spark, list(trips))[0].coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def drain():
        clean = streams.clean_stream(streams.trip_stream(spark, {"trips": f"{scratch}/in"}), zones)
        streams.run_clean_stream(clean, f"{scratch}/out", f"{scratch}/c1")
        streams.run_hourly_stream(clean, f"{scratch}/hourly", f"{scratch}/c2")
        return streams.current_hourly(spark, f"{scratch}/hourly").collect()

    deliver(trip(), trip(VendorID=2), trip(trip_distance=0.0))
    assert [r.trip_count for r in drain()] == [2]
    deliver(trip(), trip(VendorID=5))
    assert [r.trip_count for r in drain()] == [3]
    assert sorted(r.VendorID for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 5]
