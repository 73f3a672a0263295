"""Streaming trip cleaning.

Trip files are read as streams, one stream per layout (a file stream has one schema), in
file order, conformed and unioned. Repeats are removed across the whole stream with
``dropDuplicates`` on the ten columns, whose state lives in the checkpoint; late rows are
kept. The zone lookup is a static table joined to every micro-batch. Progress and all
state are checkpointed, so a restarted query resumes with the same final result.

Queries run with an ``availableNow`` trigger: they consume everything present and stop,
which makes a drained stream comparable with the batch job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripsift.functions.speed import speed_e4
from tripsift.operators.cleaning import (
    drop_null_nan,
    project_clean,
    valid_trips,
    with_guarded_speed,
    with_time_features,
)
from tripsift.operators.enrich import enrich_zones
from tripsift.schema import CONFORMED, PICKUP
from tripsift.session import use_utc
from tripsift.sources.trips import conform_trips

# Bounds a micro-batch when a large backlog is read.
FILES_PER_BATCH = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def drain(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run a stream until the available input is consumed.

    Its state is kept in RocksDB, off the JVM heap. A query copies the session's settings when it
    starts, so the caller's own setting is put back at once.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def _source(spark: SparkSession, where: str, files_per_batch: int) -> DataFrame:
    """A file stream over a table's folder of files or its single file."""
    folder, name = where.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(spark.read.parquet(where).schema).option("maxFilesPerTrigger", files_per_batch)
    # A file stream takes a single file only as a pattern; the pattern matches a folder of that name as well.
    return reader.parquet(f"{folder}/{{{name}}}")


def trip_stream(
    spark: SparkSession, tables: Mapping[str, str], files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Both layouts as one conformed stream of the ten trip columns."""
    use_utc(spark)
    parts = [conform_trips(_source(spark, where, files_per_batch)) for where in tables.values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def clean_stream(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trips of a conformed stream: repeats removed over the whole stream."""
    # Impossible trips go first, so that they never enter the deduplication state.
    distinct = valid_trips(drop_null_nan(trips)).dropDuplicates(CONFORMED)
    enriched = enrich_zones(with_time_features(distinct), zones)
    return project_clean(with_guarded_speed(enriched))


def run_clean_stream(clean: DataFrame, sink: str, checkpoint: str) -> None:
    """Append cleaned trips to a Parquet sink until the available input is consumed."""
    drain(clean.sparkSession, clean.writeStream.format("parquet").option("path", sink), checkpoint)


def hourly_state(clean: DataFrame) -> DataFrame:
    """Running per-hour trip count and exact speed sum (speed x 10000)."""
    return clean.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(speed_e4(F.col("avg_speed_mph"))).alias("speed_e4_sum"),
    )


def run_hourly_stream(clean: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the hourly table at ``table`` current: each micro-batch adds the full (24-row)
    aggregate as a new version in one file, so readers always find a whole table
    (see ``current_hourly``)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(
                "pickup_hour",
                F.col("trip_count").cast("bigint").alias("trip_count"),
                (
                    (F.col("speed_e4_sum").cast("double") / F.col("trip_count").cast("double"))
                    / F.lit(10000.0)
                ).alias("avg_speed_mph"),
            )
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{table}/version={batch_id}")
        )

    drain(clean.sparkSession, hourly_state(clean).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def current_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the hourly table."""
    versions = spark.read.parquet(table)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")


ZONE_SLOT = ["PULocationID", "pickup_date", "pickup_hour"]


def run_zone_hourly_stream(clean: DataFrame, changelog: str, checkpoint: str) -> None:
    """Count trips per pickup zone and hour slot. Each micro-batch appends the slots whose
    count changed (update mode) with the batch id, so the log holds every update; late
    rows update their old slot."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(changelog)

    counts = clean.groupBy(*ZONE_SLOT).agg(F.count(F.lit(1)).alias("trip_count"))
    drain(clean.sparkSession, counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def latest_counts(changelog: DataFrame) -> DataFrame:
    """The current count of each slot: its update with the highest batch id.

    A batch replayed after a failure appends the same counts again, which this tolerates.
    """
    return changelog.groupBy(*ZONE_SLOT).agg(
        F.max_by("trip_count", "batch_id").cast("bigint").alias("trip_count")
    )


def in_period(period: tuple[str, str]) -> Column:
    """Whether a pickup lies between the first date (included) and the last (excluded)."""
    first, last = (F.lit(d).cast("timestamp") for d in period)
    return F.coalesce((F.col(PICKUP) >= first) & (F.col(PICKUP) < last), F.lit(False))


def late_dropping_counts(
    trips: DataFrame, zones: DataFrame, period: tuple[str, str], lateness: str = "2 hours"
) -> DataFrame:
    """Hourly pickup-zone counts with a lateness bound.

    Only pickups inside ``period`` count and move the watermark: a single meter clock set years
    ahead would otherwise close every later hour. Hours still open when the input ends are
    emitted once later trips close them.

    The watermark trails the latest pickup seen by ``lateness``; a row whose hour window
    has closed (window end at or before the watermark) is dropped, and each window is
    emitted once, when it closes. Repeats are removed within the watermark: the
    deduplication key holds the pickup time, so its state is evicted as time passes.
    """
    timed = drop_null_nan(trips).where(in_period(period)).withWatermark(PICKUP, lateness)
    distinct = valid_trips(timed).dropDuplicates(CONFORMED)
    cleaned = with_guarded_speed(enrich_zones(with_time_features(distinct), zones))
    return (
        cleaned.groupBy("PULocationID", F.window(PICKUP, "1 hour").alias("slot"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(
            "PULocationID",
            F.col("slot.start").alias("slot_start"),
            F.date_format("slot.start", "yyyy-MM-dd").alias("pickup_date"),
            F.hour("slot.start").cast("bigint").alias("pickup_hour"),
            F.col("trip_count").cast("bigint").alias("trip_count"),
        )
    )
