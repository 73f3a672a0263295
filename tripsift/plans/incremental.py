"""Cleaning trip files as they arrive, and replacing re-delivered dates.

``IncrementalCleaner`` keeps, under one output root:

* ``trips/batch_id=N/``      cleaned trips accepted by batch N,
* ``keys/pickup_date=D/batch_id=N/`` the distinct ten-column rows batch N accepted,
* ``hourly_parts/batch_id=N/`` per-hour trip counts and exact speed sums of batch N,
* ``manifest/batch_id=N/``   the input files batch N processed (written last: the commit),
* ``avg_speed_per_hour/``    the hourly table over all committed batches.

A batch writes its trips, keys and hourly part first and its manifest entry last. Readers
only see batches whose manifest entry exists, and a rerun after a stop redoes the
uncommitted batch N in place (each of its folders is overwritten), so no trip is lost or
written twice. A new row equal to an accepted one is dropped by an anti join against the
accepted keys of the same pickup dates only (partition pruning keeps that join small).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.functions.speed import speed_e4
from tripsift.functions.time import pickup_date
from tripsift.operators.cleaning import project_clean, with_guarded_speed
from tripsift.plans.clean import hourly_avg_speed, zone_enriched
from tripsift.plans.stages import possible_trips
from tripsift.schema import CLEAN_TRIP_COLUMNS, CONFORMED, DROPOFF, HOURLY_FOLDER, PICKUP, TRIPS_FOLDER
from tripsift.session import use_utc
from tripsift.sources.sinks import overwrite_parquet, replace_partitions
from tripsift.sources.trips import list_parquet_files, read_trip_files
from tripsift.sources.zones import read_zone_lookup

BATCH = "batch_id"
FILES_PER_DATE = 8
CLEAN_TRIP_DDL = (
    "VendorID bigint, passenger_count bigint, trip_distance double, PULocationID bigint, "
    "DOLocationID bigint, payment_type bigint, fare_amount double, total_amount double, "
    "pickup_date string, pickup_hour bigint, pickup_dow bigint, duration_sec bigint, "
    "pickup_borough string, pickup_zone string, dropoff_borough string, "
    "dropoff_zone string, avg_speed_mph double"
)
# A missing folder, or one left by a stop before its first file was committed.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class BatchResult:
    batch_id: int | None
    files: list[str]
    rows_written: int


class IncrementalCleaner:
    def __init__(self, spark: SparkSession, input_folder: str, zones_path: str, output_root: str):
        self.spark = spark
        self.input_folder = input_folder
        self.zones_path = zones_path
        self.root = output_root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_optional(self, name: str) -> DataFrame | None:
        """The table, or None if nothing was written there yet. Any other error is raised: a
        store that cannot be read must not look like an empty one."""
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() in NOTHING_WRITTEN:
                return None
            raise

    def committed(self) -> tuple[int, set[str]]:
        """The last committed batch id (0 if none) and the files already processed."""
        manifest = self._read_optional("manifest")
        if manifest is None:
            return 0, set()
        rows = manifest.select(BATCH, "path").collect()  # one row per input file
        return max((r[BATCH] for r in rows), default=0), {r.path for r in rows}

    def trips(self) -> DataFrame:
        """The cleaned trips of all committed batches."""
        last, _ = self.committed()
        trips = self._read_optional(TRIPS_FOLDER)
        if trips is None or last == 0:
            return self.spark.createDataFrame([], CLEAN_TRIP_DDL)
        return trips.where(F.col(BATCH) <= last).select(*CLEAN_TRIP_COLUMNS)

    def run(self) -> BatchResult:
        """Process the files not yet committed as one batch, then refresh the hourly table."""
        use_utc(self.spark)
        last, done = self.committed()
        files = [p for p in list_parquet_files(self.spark, self.input_folder) if p not in done]
        if not files:
            self._write_hourly(last)
            return BatchResult(None, [], 0)
        batch = last + 1
        manifest_path = f"manifest/{BATCH}={batch}"
        if self._read_optional(manifest_path) is not None:
            raise RuntimeError(f"batch {batch} under {self.root} is committed and is not overwritten")
        zones = read_zone_lookup(self.spark, self.zones_path)
        conformed = read_trip_files(self.spark, files)
        fresh = self._unseen(conformed.select(*CONFORMED).where(F.col(PICKUP).isNotNull()), last)
        possible = zone_enriched(possible_trips(fresh), zones)
        # The two times complete the ten columns that tell trips apart.
        cleaned = project_clean(with_guarded_speed(possible), [PICKUP, DROPOFF])
        trips_path = f"{self._path(TRIPS_FOLDER)}/{BATCH}={batch}"
        overwrite_parquet(cleaned, trips_path)
        written = self.spark.read.parquet(trips_path)
        accepted = written.select(*CONFORMED).distinct().withColumns(
            {"pickup_date": pickup_date(F.col(PICKUP)), BATCH: F.lit(batch)}
        )
        replace_partitions(accepted, self._path("keys"), ["pickup_date", BATCH])
        part = written.groupBy("pickup_hour").agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum(speed_e4(F.col("avg_speed_mph"))).alias("speed_e4_sum"),
        )
        overwrite_parquet(part, f"{self._path('hourly_parts')}/{BATCH}={batch}")
        manifest = self.spark.createDataFrame([(f,) for f in files], "path string")
        overwrite_parquet(manifest, self._path(manifest_path))
        self._write_hourly(batch)
        return BatchResult(batch, files, written.count())

    def _unseen(self, conformed: DataFrame, last: int) -> DataFrame:
        """Complete new rows not equal to a row accepted by a batch up to ``last``."""
        keys = self._read_optional("keys") if last else None
        if keys is None:  # No trip was accepted so far.
            return conformed
        dates = [
            r[0]
            for r in conformed.select(pickup_date(F.col(PICKUP))).distinct().collect()
        ]  # calendar dates: bounded by the span of the data, not by its size
        earlier = keys.where(F.col("pickup_date").isin(dates) & (F.col(BATCH) <= last))
        return conformed.join(earlier.select(*CONFORMED), CONFORMED, "left_anti")

    def _write_hourly(self, last: int) -> None:
        parts = self._read_optional("hourly_parts")
        if parts is None or last == 0:
            return
        committed = parts.where(F.col(BATCH) <= last)
        hourly = (
            committed.groupBy("pickup_hour")
            .agg(F.sum("trip_count").alias("trip_count"), F.sum("speed_e4_sum").alias("s"))
            .select(
                "pickup_hour",
                F.col("trip_count").cast("bigint").alias("trip_count"),
                ((F.col("s").cast("double") / F.col("trip_count").cast("double")) / F.lit(10000.0))
                .alias("avg_speed_mph"),
            )
        )
        overwrite_parquet(hourly, self._path(HOURLY_FOLDER))


class DatedTripTable:
    """Cleaned trips stored by pickup date, replaced date by date.

    ``data/version=N/pickup_date=D/`` holds what version N brought, and ``dates/version=N`` the
    version that each date is read from. The latter is a small file written last: until it is
    there, readers see the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dates(self) -> DataFrame | None:
        try:
            dates = self.spark.read.parquet(f"{self.root}/dates")
        except AnalysisException as error:
            if error.getCondition() in NOTHING_WRITTEN:
                return None
            raise
        latest = dates.agg(F.max("version")).first()[0]
        return dates.where(F.col("version") == latest)

    def trips(self) -> DataFrame:
        dates = self._dates()
        if dates is None:
            return self.spark.createDataFrame([], CLEAN_TRIP_DDL)
        dates = dates.select("pickup_date", F.col("data_version").alias("version"))
        data = self.spark.read.parquet(f"{self.root}/data").withColumn("pickup_date", F.col("pickup_date").cast("string"))
        return data.join(F.broadcast(dates), ["pickup_date", "version"]).select(*CLEAN_TRIP_COLUMNS)

    def replace_dates(self, delivery: DataFrame) -> None:
        """Give every date of the delivery exactly its rows. Other dates keep theirs."""
        before = self._dates()
        version = 1 if before is None else before.first()["version"] + 1
        path = f"{self.root}/data/version={version}"
        # A few files per date, however many tasks there are.
        part = F.pmod(F.xxhash64(*CLEAN_TRIP_COLUMNS), F.lit(FILES_PER_DATE))
        overwrite_parquet(delivery.select(*CLEAN_TRIP_COLUMNS).repartition("pickup_date", part), path, ["pickup_date"])
        try:
            written = self.spark.read.parquet(path).select(F.col("pickup_date").cast("string")).distinct()
        except AnalysisException as error:
            if error.getCondition() in NOTHING_WRITTEN:  # The delivery held no valid trip.
                return
            raise
        dates = written.withColumn("data_version", F.lit(version))
        if before is not None:
            kept = before.select("pickup_date", "data_version").join(written, "pickup_date", "left_anti")
            dates = dates.unionByName(kept)
        overwrite_parquet(dates.coalesce(1), f"{self.root}/dates/version={version}")


def reload_trip_dates(table: DatedTripTable, delivery: DataFrame, hourly_path: str) -> DataFrame:
    """Merge a cleaned delivery into a trip table and recompute the hourly table from the result.
    Repeating a delivery changes nothing."""
    table.replace_dates(delivery)
    merged = table.trips()
    overwrite_parquet(hourly_avg_speed(merged), hourly_path)
    return merged
