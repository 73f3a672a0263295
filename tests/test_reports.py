"""Reports, run comparison and forecasts on a few hand-built trips, with results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import frames, trip
from tripsift import jobs
from tripsift.plans import reports
from tripsift.plans.benchmark import speed_sum_benchmark
from tripsift.plans.clean import clean_trips_frame, hourly_avg_speed
from tripsift.plans.compare import compare_tables

SUNDAY, MONDAY = "2024-01-07", "2024-01-08"


@pytest.fixture(scope="module")
def trips(spark):
    """Two trips from zone 1 to 2 on a Sunday at 15 mph, one back on the Monday at 20 mph."""
    rows = [
        trip(),
        trip(trip_distance=5.0, seconds=1200, payment_type=2, passenger_count=2, fare_amount=20.0, total_amount=20.0),
        trip(
            VendorID=2, tpep_pickup_datetime=datetime(2024, 1, 8, 9), seconds=1800, trip_distance=10.0,
            PULocationID=2, DOLocationID=1, fare_amount=30.0, total_amount=40.0,
        ),
    ]
    return clean_trips_frame(*frames(spark, rows)).cache()


EXPECTED = {
    "vendor_daily_stats": [(1, SUNDAY, 2, 3.75, 900, 32.5), (2, MONDAY, 1, 10, 1800, 40)],
    "passenger_count_distribution": [(1, 2, 2 / 3, 6.25, 26.25), (2, 1, 1 / 3, 5, 20)],
    "trip_speed_bands": [(15, 2, 2 / 3, 3.75), (20, 1, 1 / 3, 10)],
    "zone_net_flow": [(1, SUNDAY, 2, 0, -2), (1, MONDAY, 0, 1, 1), (2, SUNDAY, 0, 2, 2), (2, MONDAY, 1, 0, -1)],
    "dropoff_borough_matrix": [("Eastbank", "Northgate", 2, 1, 3.75), ("Northgate", "Eastbank", 1, 1, 10)],
    "hourly_speed_by_date": [(SUNDAY, 8, 2, 15), (MONDAY, 9, 1, 20)],
    "daily_trip_volume": [(SUNDAY, 2, 7.5, 30, 32.5, 900, 15), (MONDAY, 1, 10, 30, 40, 1800, 20)],
    "weekday_hour_profile": [(1, 8, 2, 900, 15), (2, 9, 1, 1800, 20)],
    "borough_hourly_speed": [("Eastbank", 8, 2, 15), ("Northgate", 9, 1, 20)],
    "zone_pair_flows": [(1, 2, 2, 3.75, 900, 15), (2, 1, 1, 10, 1800, 20)],
    "pickup_zone_revenue": [
        (1, "Eastbank", "Fairhaven Flats", 2, 30, 32.5, 16.25), (2, "Northgate", "Glenrock Docks", 1, 30, 40, 40),
    ],
    "top_pickup_zones_per_borough": [("Eastbank", 1, 1, 2), ("Northgate", 1, 2, 1)],
    "payment_mix_by_vendor": [(1, 1, 1, 0.5, 12.5), (1, 2, 1, 0.5, 20), (2, 1, 1, 1, 40)],
    "distance_histogram": [(2, 1, 15, 1 / 3), (5, 1, 15, 1 / 3), (10, 1, 20, 1 / 3)],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report(trips, report):
    got = getattr(reports, report)(trips).collect()
    assert sorted(map(tuple, got)) == [pytest.approx(row) for row in sorted(EXPECTED[report])]


def test_speed_sums(trips):
    sums = speed_sum_benchmark(trips)
    assert (sums.trip_rows, sums.native_sum, sums.guarded_sum) == (3, 50, 50)
    assert sums.native_s >= 0 and sums.guarded_s >= 0


def test_runs_differ_by_any_row(trips):
    hourly = hourly_avg_speed(trips)
    assert compare_tables(trips, trips.repartition(3), hourly, hourly).verdict == "IDENTICAL"
    first = F.col("VendorID") == 2
    moved_null = [
        trips.withColumn(c, F.when(~first, F.col(c))) for c in ("pickup_zone", "dropoff_zone")
    ]
    others = [
        trips.withColumn("fare_amount", F.when(first, 30.01).otherwise(F.col("fare_amount"))),
        trips.union(trips.where(first)),
        trips.where(~first),
        moved_null[0],
    ]
    for other in others:
        assert compare_tables(trips, other, hourly, hourly).verdict == "DIFFERENT"
    assert compare_tables(*moved_null, hourly, hourly).verdict == "DIFFERENT"
    assert compare_tables(trips, trips, hourly, hourly.where("pickup_hour = 8")).verdict == "DIFFERENT"


def test_demand_forecast_beats_last_week(spark, sf01):
    got = jobs.zone_demand_forecast(spark, sf01).toPandas()
    past = jobs.clean_trips(spark, sf01).where("pickup_date BETWEEN '2024-03-18' AND '2024-03-24'")
    ahead = F.date_add("pickup_date", 7).cast("string").alias("pickup_date")
    last = past.groupBy("PULocationID", ahead, "pickup_hour").agg(F.count("*").alias("last_week")).toPandas()
    both = got.merge(last, how="left").fillna({"last_week": 0})

    def error(column):
        return ((both[column] - both.trip_count) ** 2).mean()

    assert error("predicted_trips") <= 0.7 * error("last_week")
