"""Cleaning rules on hand-built boundary rows."""

from datetime import datetime, timedelta

from tests.builders import BASE_PICKUP, frames, trip
from tripsift.plans.clean import clean_trips_frame, hourly_avg_speed
from tripsift.schema import CLEAN_TRIP_COLUMNS


def clean_rows(spark, trips, **kw):
    conformed, zones = frames(spark, trips, **kw)
    return [r.asDict() for r in clean_trips_frame(conformed, zones).collect()]


def test_base_trip(spark):
    (row,) = clean_rows(spark, [trip()])
    assert list(row) == CLEAN_TRIP_COLUMNS
    assert row["pickup_date"] == "2024-01-07"
    assert row["pickup_hour"] == 8 and row["pickup_dow"] == 1
    assert row["duration_sec"] == 600 and row["avg_speed_mph"] == 15.0
    assert (row["pickup_borough"], row["pickup_zone"]) == ("Eastbank", "Fairhaven Flats")


def test_missing_values_drop_but_infinity_stays(spark):
    rows = clean_rows(spark, [
        trip(VendorID=None),
        trip(passenger_count=None),
        trip(trip_distance=float("nan")),
        trip(total_amount=float("nan")),
        trip(tpep_pickup_datetime=None),
        trip(fare_amount=float("inf"), total_amount=20.0),
    ])
    assert len(rows) == 1 and rows[0]["fare_amount"] == float("inf")


def test_copies_collapse_but_output_may_repeat(spark):
    later = BASE_PICKUP + timedelta(minutes=1)
    rows = clean_rows(spark, [trip(), trip(), trip(tpep_pickup_datetime=later)])
    assert len(rows) == 2
    assert rows[0] == rows[1]  # timestamps are dropped, so two trips look alike


def test_bounds(spark):
    kept = clean_rows(spark, [
        trip(trip_distance=199.99, seconds=21600),
        trip(trip_distance=0.01, tpep_pickup_datetime=datetime(2024, 1, 7, 8, 0, 0, 900000),
             tpep_dropoff_datetime=datetime(2024, 1, 7, 8, 0, 1, 100000)),
        trip(fare_amount=0.0, total_amount=0.0),
        trip(passenger_count=0),
        trip(tpep_pickup_datetime=datetime(2002, 5, 1, 10, 0, 0)),
        trip(trip_distance=100.0, seconds=3600),
        trip(trip_distance=0.0001, seconds=21600),
    ])
    speeds = sorted(r["avg_speed_mph"] for r in kept)
    assert speeds == sorted([33.3317, 36.0, 15.0, 15.0, 15.0, 100.0, 0.0])
    dropped = clean_rows(spark, [
        trip(trip_distance=0.0),
        trip(trip_distance=200.0, seconds=21600),
        trip(seconds=0),
        trip(seconds=-60),
        trip(seconds=21601),
        trip(fare_amount=-0.01),
        trip(total_amount=-0.01),
        trip(PULocationID=99),
        trip(DOLocationID=99),
        trip(trip_distance=100.00004, seconds=3600),
    ])
    assert dropped == []


def test_zone_names_verbatim_and_repeated_ids(spark):
    rows = clean_rows(spark, [trip(PULocationID=3), trip(DOLocationID=4)])
    na = [r for r in rows if r["PULocationID"] == 3]
    assert [(r["pickup_borough"], r["pickup_zone"]) for r in na] == [("N/A", "")]
    assert len([r for r in rows if r["DOLocationID"] == 4]) == 2


def test_saturday_late_evening(spark):
    (row,) = clean_rows(spark, [trip(tpep_pickup_datetime=datetime(2024, 1, 6, 23, 59, 59))])
    assert (row["pickup_hour"], row["pickup_dow"], row["pickup_date"]) == (23, 7, "2024-01-06")


def test_hourly_mean_is_exact_and_unweighted(spark):
    conformed, zones = frames(spark, [
        trip(trip_distance=0.01, seconds=128),
        trip(trip_distance=0.23, seconds=640),
        trip(trip_distance=2.5, seconds=600, tpep_pickup_datetime=BASE_PICKUP + timedelta(minutes=5)),
    ])
    (row,) = hourly_avg_speed(clean_trips_frame(conformed, zones)).collect()
    assert row.trip_count == 3
    assert row.avg_speed_mph == ((2812 + 12937 + 150000) / 3) / 10000
