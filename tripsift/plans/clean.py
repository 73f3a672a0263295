"""The trip cleaning job.

Raw trip files of any layout are conformed to ten typed columns, incomplete rows are
dropped, each distinct trip is kept once, impossible trips are removed, time features,
zone names and the guarded speed are added, and the cleaned trips are written as Parquet.
The hourly speed summary is then computed from the trips as written.

The whole chain is one lazy plan: Catalyst pushes the range rules below the distinct, so
only plausible rows are shuffled, and the zone lookups are broadcast, so the distinct is
the plan's only shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.functions.speed import speed_e4
from tripsift.operators.batches import BatchStep
from tripsift.operators.cleaning import (
    dedup_trips,
    drop_null_nan,
    project_clean,
    valid_trips,
    with_guarded_speed,
    with_time_features,
)
from tripsift.operators.enrich import enrich_zones
from tripsift.plans.audit import rejected_trips, trip_ledger
from tripsift.schema import CLEAN_TRIP_COLUMNS, CONFORMED, HOURLY_FOLDER, QUARANTINE_FOLDER, TRIPS_FOLDER
from tripsift.session import new_work_dir, use_utc
from tripsift.sources.sinks import overwrite_parquet, read_back
from tripsift.sources.trips import SOURCE_TABLE, read_trip_folder, read_trip_tables
from tripsift.sources.zones import read_zone_lookup
from tripsift.tables import TripInputs

SpeedStep = Callable[[DataFrame], DataFrame]


def conformed_trips(spark: SparkSession, inputs: TripInputs | str) -> DataFrame:
    """All raw rows of the trip tables conformed to ten columns, with ``source_table``.

    ``inputs`` is either a :class:`TripInputs` or a folder of trip files (whose rows all
    carry the folder's name).
    """
    use_utc(spark)
    if isinstance(inputs, str):
        return read_trip_folder(spark, inputs, inputs.rstrip("/").rsplit("/", 1)[-1])
    return read_trip_tables(spark, inputs.trips)


def zones_of(spark: SparkSession, inputs: TripInputs) -> DataFrame:
    return read_zone_lookup(spark, inputs.zones)


def zone_enriched(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips with time features and both zone roles attached."""
    return enrich_zones(with_time_features(valid), zones)


def clean_trips_frame(
    conformed: DataFrame, zones: DataFrame, speed_step: SpeedStep = with_guarded_speed
) -> DataFrame:
    """The cleaned trips as a lazy plan, from conformed rows and the zone lookup.

    ``speed_step`` adds ``avg_speed_mph`` and drops trips without one; by default the
    built-in guarded speed, or a step that calls user code (see ``plans.udf_speed``).
    Columns beyond the conformed ones are carried along, unless named like an output column.
    """
    known = {*CONFORMED, *CLEAN_TRIP_COLUMNS, SOURCE_TABLE}
    added = [c for c in conformed.columns if c not in known]
    distinct = dedup_trips(drop_null_nan(conformed), added)
    enriched = zone_enriched(valid_trips(distinct), zones)
    return project_clean(speed_step(enriched), added)


def hourly_avg_speed(trips: DataFrame) -> DataFrame:
    """Per pickup hour: trips and the exact mean of their guarded speeds.

    Speeds are summed as exact integers (speed x 10000), so the mean does not depend on
    partitioning or row order; ``(s / trip_count) / 10000`` is then taken in double
    arithmetic, in that order. Empty hours are absent; rows are ordered by hour.
    """
    return (
        trips.groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum(speed_e4(F.col("avg_speed_mph"))).alias("speed_e4_sum"),
        )
        .select(
            "pickup_hour",
            "trip_count",
            (
                (F.col("speed_e4_sum").cast("double") / F.col("trip_count").cast("double"))
                / F.lit(10000.0)
            ).alias("avg_speed_mph"),
        )
        .orderBy("pickup_hour")
    )


@dataclass(frozen=True)
class CleanRun:
    """What one run of the cleaning job wrote."""

    output_root: str
    trips_path: str
    hourly_path: str
    rows: int


def run_clean_job(
    spark: SparkSession,
    inputs: TripInputs | str,
    zones_path: str | None,
    output_root: str,
    speed_step: SpeedStep = with_guarded_speed,
    batch_step: BatchStep | None = None,
    quarantine: bool = False,
) -> CleanRun:
    """Run the cleaning job end to end.

    Reads every trip file with its own physical schema, writes ``trips/`` under
    ``output_root`` (replacing a previous run's), reads it back, writes
    ``avg_speed_per_hour/`` from it, and reports the number of trip rows written. A trip
    folder without Parquet files fails with an error naming the folder. ``batch_step`` is user
    code for batches of the conformed columns, run before incomplete rows are dropped. With
    ``quarantine``, ``rejected_trips/`` beside the trips holds every rejected row and the first rule
    it fails.
    """
    use_utc(spark)
    if isinstance(inputs, str):
        if zones_path is None:
            raise ValueError("a zone lookup path is required with a trip folder")
        conformed = conformed_trips(spark, inputs)
        zones = read_zone_lookup(spark, zones_path)
    else:
        conformed = conformed_trips(spark, inputs)
        zones = read_zone_lookup(spark, zones_path or inputs.zones)
    if batch_step:
        conformed = batch_step.apply(conformed.select(*CONFORMED))
    root = output_root.rstrip("/")
    trips_path, hourly_path = f"{root}/{TRIPS_FOLDER}", f"{root}/{HOURLY_FOLDER}"
    overwrite_parquet(clean_trips_frame(conformed, zones, speed_step), trips_path)
    if quarantine:
        overwrite_parquet(rejected_trips(trip_ledger(conformed, zones)), f"{root}/{QUARANTINE_FOLDER}")
    written = read_back(spark, trips_path, CLEAN_TRIP_COLUMNS)
    overwrite_parquet(hourly_avg_speed(written), hourly_path)
    rows = read_back(spark, trips_path).count()
    return CleanRun(root, trips_path, hourly_path, rows)


def run_clean_job_in_folder(
    spark: SparkSession,
    data_dir: str,
    speed_step: SpeedStep = with_guarded_speed,
    batch_step: BatchStep | None = None,
    quarantine: bool = False,
) -> CleanRun:
    """Run the cleaning job on the trip tables of ``data_dir`` into a fresh work folder."""
    inputs = TripInputs.in_folder(data_dir)
    return run_clean_job(spark, inputs, None, new_work_dir(spark, "clean"), speed_step, batch_step, quarantine)


def clean_trips_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned trips of ``data_dir`` as a lazy plan (nothing written)."""
    inputs = TripInputs.in_folder(data_dir)
    return clean_trips_frame(conformed_trips(spark, inputs), zones_of(spark, inputs))
