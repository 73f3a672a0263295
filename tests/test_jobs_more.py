"""Laws of the incremental, streaming, approximate and model jobs on the small tables."""

import math
import os

from pyspark.sql import functions as F

from tests.conftest import duck
from tests.frames import assert_same_rows
from tripsift import jobs
from tripsift.plans import cleaning_sql
from tripsift.plans.clean import clean_trips_from_folder
from tripsift.plans.incremental import IncrementalCleaner
from tripsift.plans.reports import approx_distinct_routes, approx_heavy_pickup_zones, approx_speed_quantiles
from tripsift.sources.logs import read_resource_log_files
from tripsift.tables import table_path


def test_incremental_resumes_after_a_stop(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    current = spark.read.parquet(table_path(sf001, "taxi_trips"))
    legacy = spark.read.parquet(table_path(sf001, "taxi_trips_legacy"))
    current.where(F.col("VendorID") == 1).coalesce(1).write.mode("append").parquet(landing)
    cleaner = IncrementalCleaner(spark, landing, table_path(sf001, "taxi_zones"), out)
    assert cleaner.run().batch_id == 1
    current.where(~(F.col("VendorID") == 1) | F.col("VendorID").isNull()).coalesce(1).write.mode(
        "append").parquet(landing)
    legacy.coalesce(1).write.mode("append").parquet(landing)
    legacy.coalesce(1).write.mode("append").parquet(landing)  # a second copy of a delivery
    # A run without new files does nothing.
    cleaner.run()
    assert cleaner.run().batch_id is None
    expected = duck(sf001).execute(cleaning_sql.CLEAN_TRIPS_SQL).df()
    assert_same_rows(cleaner.trips().toPandas(), expected)
    hourly = spark.read.parquet(f"{out}/avg_speed_per_hour").toPandas()
    assert_same_rows(hourly, duck(sf001).execute(cleaning_sql.HOURLY_AVG_SPEED_SQL).df())


def test_stream_matches_batch(spark, sf001):
    got = jobs.clean_trips_stream(spark, sf001).toPandas()
    assert_same_rows(got, duck(sf001).execute(cleaning_sql.CLEAN_TRIPS_SQL).df())
    hourly = jobs.hourly_speed_stream(spark, sf001).toPandas()
    assert_same_rows(hourly, duck(sf001).execute(cleaning_sql.HOURLY_AVG_SPEED_SQL).df())


def test_approximate_reports_meet_their_bounds(spark, sf01):
    trips = clean_trips_from_folder(spark, sf01).cache()
    pdf = trips.select("pickup_hour", "pickup_date", "PULocationID", "DOLocationID", "avg_speed_mph").toPandas()
    for r in approx_speed_quantiles(trips).collect():
        speeds = pdf.loc[pdf.pickup_hour == r.pickup_hour, "avg_speed_mph"].values
        n = len(speeds)
        assert r.trip_count == n
        for q, v in ((0.5, r.p50_mph), (0.9, r.p90_mph), (0.99, r.p99_mph)):
            assert v in set(speeds)
            assert (speeds < v).sum() <= q * n + 0.01 * n
            assert (speeds <= v).sum() >= q * n - 0.01 * n
    exact = pdf.drop_duplicates(["pickup_date", "PULocationID", "DOLocationID"]).groupby(
        "pickup_date").size()
    for r in approx_distinct_routes(trips).collect():
        assert abs(r.distinct_routes - exact[r.pickup_date]) <= 0.05 * exact[r.pickup_date]
    counts, n = pdf.PULocationID.value_counts(), len(pdf)
    got = {r.PULocationID: r.est_count for r in approx_heavy_pickup_zones(trips).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    for z, est in got.items():
        assert counts[z] >= 0.009 * n and abs(est - counts[z]) <= 0.001 * n
    trips.unpersist()


def test_resource_log_files_get_line_numbers(spark, scratch):
    folder = f"{scratch}/logs"
    os.makedirs(folder)
    lines = [f"node{1 + i % 2},{i % 97}.5%,{100 + i}MiB / 3.84GiB" for i in range(5000)]
    lines[7] = ""
    with open(f"{folder}/run_a.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(f"{folder}/run_b.csv", "w") as f:
        f.write("node1,--,-- / --\nnode9,1%,1GiB / 2GiB,extra\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = read_resource_log_files(spark, folder).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = got[got.source == "run_a.csv"].sort_values("line_no")
    assert list(a.line_no) == list(range(1, 5001))
    assert list(a.line) == lines
    b = got[got.source == "run_b.csv"].sort_values("line_no")
    assert list(b.line) == ["node1,--,-- / --", "node9,1%,1GiB / 2GiB,extra"]
