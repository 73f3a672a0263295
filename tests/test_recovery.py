"""Jobs that are stopped, or whose store fails for a moment, lose no committed trips."""

import os

import pytest
from pyspark.sql import functions as F

from tripsift.plans import incremental
from tests.builders import TRIP_DDL, ZONE_DDL, ZONES, trip
from tripsift.plans.clean import clean_trips_frame, clean_trips_from_folder, run_clean_job
from tripsift.plans.incremental import DatedTripTable, IncrementalCleaner
from tripsift.schema import CLEAN_TRIP_COLUMNS
from tripsift.sources.trips import read_trip_tables
from tripsift.tables import table_path


def test_a_failed_manifest_read_is_raised(spark, sf001, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    trips = spark.read.parquet(table_path(sf001, "taxi_trips"))
    trips.limit(500).write.parquet(landing)
    cleaner = IncrementalCleaner(spark, landing, table_path(sf001, "taxi_zones"), out)
    cleaner.run()
    before = cleaner.trips().count()
    trips.limit(900).write.mode("append").parquet(landing)
    broken = f"{out}/manifest/batch_id=1"
    part = next(f for f in os.listdir(broken) if f.endswith(".parquet"))
    with open(f"{broken}/{part}", "rb") as f:
        whole = f.read()
    with open(f"{broken}/{part}", "wb") as f:
        f.write(b"damaged for this test")
    os.remove(f"{broken}/.{part}.crc")
    with pytest.raises(Exception):
        cleaner.run()
    with open(f"{broken}/{part}", "wb") as f:
        f.write(whole)
    assert cleaner.trips().count() == before
    # Should the manifest seem empty all the same, the committed batch stays.
    monkeypatch.setattr(cleaner, "committed", lambda: (0, set()))
    with pytest.raises(RuntimeError, match="committed"):
        cleaner.run()


def test_rejected_trips_lie_beside_the_trips(spark, scratch):
    spark.createDataFrame([trip(), trip(), trip(trip_distance=0.0)], TRIP_DDL).write.parquet(f"{scratch}/in")
    spark.createDataFrame(ZONES, ZONE_DDL).write.parquet(f"{scratch}/zones")
    run = run_clean_job(spark, f"{scratch}/in", f"{scratch}/zones", f"{scratch}/out", quarantine=True)
    assert (run.rows, sorted(os.listdir(run.output_root))) == (1, ["avg_speed_per_hour", "rejected_trips", "trips"])
    rejected = spark.read.parquet(f"{scratch}/out/rejected_trips").collect()
    assert sorted(r.trip_distance for r in rejected) == [0.0, 2.5]


def test_a_first_delivery_without_valid_trips(spark, scratch):
    landing, zones = f"{scratch}/landing", f"{scratch}/zones"
    spark.createDataFrame(ZONES, ZONE_DDL).write.parquet(zones)
    cleaner = IncrementalCleaner(spark, landing, zones, f"{scratch}/out")
    delivered = []
    for distance in (0.0, 2.5, 2.5):
        spark.createDataFrame([trip(trip_distance=distance)], TRIP_DDL).write.mode("append").parquet(landing)
        cleaner.run()
        delivered.append(cleaner.trips().count())
    assert delivered == [0, 1, 1]


def test_reloading_a_delivery_without_trips_changes_nothing(spark, scratch):
    table = DatedTripTable(spark, f"{scratch}/trips")
    zones = spark.createDataFrame(ZONES, ZONE_DDL)
    clean = lambda **changes: clean_trips_frame(spark.createDataFrame([trip(**changes)], TRIP_DDL), zones)
    table.replace_dates(clean(trip_distance=0.0))
    assert table.trips().count() == 0
    table.replace_dates(clean())
    table.replace_dates(clean(trip_distance=0.0))
    assert [r.trip_distance for r in table.trips().collect()] == [2.5]
    table.replace_dates(clean(trip_distance=3.0))
    assert [r.trip_distance for r in table.trips().collect()] == [3.0]


@pytest.mark.parametrize("stopped_at", ["keys", "hourly_parts", "manifest"])
def test_a_stopped_batch_is_done_again(spark, sf001, scratch, monkeypatch, stopped_at):
    landing = f"{scratch}/landing"
    spark.read.parquet(table_path(sf001, "taxi_trips")).limit(800).write.parquet(landing)
    cleaner = IncrementalCleaner(spark, landing, table_path(sf001, "taxi_zones"), f"{scratch}/out")
    real = {n: getattr(incremental, n) for n in ("overwrite_parquet", "replace_partitions")}

    def stop(write):
        def run(df, path, *rest):
            if f"/{stopped_at}" in path:
                raise KeyboardInterrupt
            write(df, path, *rest)
        return run

    for name, write in real.items():
        monkeypatch.setattr(incremental, name, stop(write))
    with pytest.raises(KeyboardInterrupt):
        cleaner.run()
    assert cleaner.trips().count() == 0
    for name, write in real.items():
        monkeypatch.setattr(incremental, name, write)
    assert cleaner.run().batch_id == 1
    whole = IncrementalCleaner(spark, landing, table_path(sf001, "taxi_zones"), f"{scratch}/other")
    whole.run()
    assert cleaner.trips().exceptAll(whole.trips()).count() == 0
    assert cleaner.trips().count() == whole.trips().count() > 0


def test_dates_switch_only_when_the_delivery_is_complete(spark, sf001, scratch, monkeypatch):
    trips = clean_trips_from_folder(spark, sf001).select(*CLEAN_TRIP_COLUMNS).cache()
    table = DatedTripTable(spark, f"{scratch}/table")
    table.replace_dates(trips)
    assert table.trips().dtypes == trips.dtypes
    day = trips.groupBy("pickup_date").count().orderBy(F.desc("count")).first()
    delivery = trips.where(F.col("pickup_date") == day.pickup_date).limit(3)
    write = incremental.overwrite_parquet

    def stop(df, path, *rest):
        if "/dates/" in path:
            raise KeyboardInterrupt
        write(df, path, *rest)

    monkeypatch.setattr(incremental, "overwrite_parquet", stop)
    with pytest.raises(KeyboardInterrupt):
        table.replace_dates(delivery)
    assert table.trips().count() == trips.count()
    monkeypatch.setattr(incremental, "overwrite_parquet", write)
    for _ in range(2):
        table.replace_dates(delivery)
        assert table.trips().count() == trips.count() - day["count"] + 3


def test_a_table_folder_with_drifting_files(spark, scratch):
    made = "1 AS VendorID, timestamp'2024-01-01' AS tpep_pickup_datetime, timestamp'2024-01-01' AS tpep_dropoff_datetime, 1D AS trip_distance, 1L AS PULocationID, 1L AS DOLocationID, 1L AS payment_type, 1D AS fare_amount, 1D AS total_amount"
    folder = f"{scratch}/taxi_trips.parquet"
    for count in ("2L", "3.9D"):
        spark.sql(f"SELECT {made}, {count} AS passenger_count").write.mode("append").parquet(folder)
    got = read_trip_tables(spark, {"taxi_trips": table_path(scratch, "taxi_trips")})
    assert sorted(r.passenger_count for r in got.collect()) == [2, 3]
    assert table_path(f"file://{scratch}", "taxi_trips") == f"file://{folder}"
