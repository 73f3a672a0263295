"""The streaming jobs over trip tables that are folders of files."""

from datetime import timedelta

import pytest

from tests.builders import BASE_PICKUP, TRIP_DDL, ZONE_DDL, ZONES, trip
from tripsift import jobs


@pytest.fixture()
def folders(spark, scratch) -> str:
    """Tables of several files each. One trip comes in both layouts, and one begins five hours later."""
    later = trip(tpep_pickup_datetime=BASE_PICKUP + timedelta(hours=5))
    for table, files in {"taxi_trips": [trip(), trip(trip_distance=3.0)], "taxi_trips_legacy": [trip(), later]}.items():
        for row in files:
            spark.createDataFrame([row], TRIP_DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")
    spark.createDataFrame(ZONES, ZONE_DDL).write.parquet(f"{scratch}/taxi_zones.parquet")
    return scratch


def test_trips_of_every_file_are_cleaned(spark, folders):
    got = jobs.clean_trips_stream(spark, folders).collect()
    assert sorted((r.pickup_hour, r.trip_distance) for r in got) == [(8, 2.5), (8, 3.0), (13, 2.5)]


def test_the_hourly_table_counts_trips_of_every_file(spark, folders):
    assert [(r.pickup_hour, r.trip_count, r.avg_speed_mph) for r in jobs.hourly_speed_stream(spark, folders).collect()] == [(8, 2, 16.5), (13, 1, 15.0)]


def test_hours_close_over_trips_of_every_file(spark, folders):
    got = jobs.late_row_drop_stream(spark, folders).collect()
    assert [(r.PULocationID, r.pickup_date, r.pickup_hour, r.trip_count) for r in got] == [(1, "2024-01-07", 8, 2)]


def test_zone_hours_count_trips_of_every_file(spark, folders):
    got = jobs.stream_zone_hourly_counts(spark, folders).collect()
    assert sorted((r.PULocationID, r.pickup_date, r.pickup_hour, r.trip_count) for r in got) == [(1, "2024-01-07", 8, 2), (1, "2024-01-07", 13, 1)]
