"""Reading trip files whose physical types drift, and the zone lookup."""

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import TRIP_DDL, trip
from tripsift.sources.trips import (
    MissingTripColumn,
    MissingTripFiles,
    list_parquet_files,
    read_trip_folder,
    trip_file_groups,
)
from tripsift.sources.zones import read_zone_lookup


def test_files_with_drifting_types(spark, scratch):
    base = spark.createDataFrame([trip(passenger_count=1)], TRIP_DDL)
    base.coalesce(1).write.parquet(f"{scratch}/a")
    drifted = base.withColumn("passenger_count", F.lit(1.9)).withColumn(
        "PULocationID", F.col("PULocationID").cast("int")
    ).withColumn("tip_amount", F.lit(2.0))
    drifted.coalesce(1).write.parquet(f"{scratch}/b")
    nan = base.withColumn("passenger_count", F.lit(float("nan")))
    nan.coalesce(1).write.parquet(f"{scratch}/c")
    folder = f"{scratch}/in"
    os.makedirs(folder)
    for sub in "abc":
        for name in os.listdir(f"{scratch}/{sub}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/{sub}/{name}", f"{folder}/{sub}-{name}")
    os.makedirs(f"{folder}/nested")
    rows = read_trip_folder(spark, folder, "drift").orderBy("passenger_count").collect()
    assert [r.passenger_count for r in rows] == [None, 1, 1]
    assert {r.source_table for r in rows} == {"drift"}
    assert dict(read_trip_folder(spark, folder).dtypes)["PULocationID"] == "bigint"
    assert len(list_parquet_files(spark, folder)) == 3


def test_schema_jobs_do_not_grow_with_files(spark, scratch):
    base = spark.createDataFrame([trip()], TRIP_DDL)
    layouts = [base, base.withColumn("VendorID", F.col("VendorID").cast("int"))]

    def jobs_for(copies: int) -> int:
        folder = f"{scratch}/{copies}"
        for layout in layouts:
            layout.unionAll(layout).repartition(1).write.mode("append").parquet(folder)
            for _ in range(copies - 1):
                layout.coalesce(1).write.mode("append").parquet(folder)
        files = list_parquet_files(spark, folder)
        spark.sparkContext.setJobGroup(folder, "schemas")
        groups = trip_file_groups(spark, files)
        spark.sparkContext.setJobGroup("other", "")
        assert len(files) == 2 * copies and sorted(map(len, groups.values())) == [copies, copies]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))

    assert jobs_for(1) == jobs_for(6) <= 2


def test_empty_folder_names_the_folder(spark, scratch):
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    with pytest.raises(MissingTripFiles, match="empty"):
        read_trip_folder(spark, empty)


def test_missing_column_is_reported(spark, scratch):
    spark.createDataFrame([trip()], TRIP_DDL).drop("fare_amount").write.parquet(f"{scratch}/m")
    with pytest.raises(MissingTripColumn, match="fare_amount"):
        read_trip_folder(spark, f"{scratch}/m")


def test_zone_csv_keeps_placeholders(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n1,"N/A","NA",""\n2,"Unknown","","N/A"\n')
    rows = {r.LocationID: r for r in read_zone_lookup(spark, path).collect()}
    assert (rows[1].Borough, rows[1].Zone) == ("N/A", "NA")
    assert (rows[2].Borough, rows[2].Zone, rows[2].service_zone) == ("Unknown", "", "N/A")
