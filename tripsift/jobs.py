"""Ready-to-run jobs over a data folder.

Each job takes a Spark session and a data folder holding the input tables (see
``tripsift.tables``) and returns its result as a DataFrame. Jobs that write (the cleaning
job and its variants) write into a fresh folder under the session's checkpoint folder and
return the written result read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.operators import batches as _batches
from tripsift.operators import reconcile as _reconcile
from tripsift.operators.cleaning import with_time_features
from tripsift.plans import audit as _audit
from tripsift.plans import benchmark as _benchmark
from tripsift.plans import clean as _clean
from tripsift.plans import compare as _compare
from tripsift.plans import history as _history
from tripsift.plans import hooks as _hooks
from tripsift.plans import charges as _charges
from tripsift.plans import incremental as _incremental
from tripsift.plans import lateness as _lateness
from tripsift.plans import models as _models
from tripsift.plans import movements as _movements
from tripsift.plans import release as _release
from tripsift.plans import reports as _reports
from tripsift.plans import resources as _resources
from tripsift.plans import routes as _routes
from tripsift.plans import runs as _runs
from tripsift.plans import stages as _stages
from tripsift.plans import udf_speed as _udf_speed
from tripsift.plans import zone_demand as _zone_demand
from tripsift.schema import CLEAN_TRIP_COLUMNS, HOURLY_COLUMNS, QUARANTINE_FOLDER
from tripsift.session import new_work_dir, use_utc
from tripsift.sources.trips import read_trip_tables
from tripsift.tables import RESOURCE_LOG, RUN_LOG, TRIP_TABLES, TripInputs, read_table, table_path


log = logging.getLogger(__name__)
# The dates that the trip tables cover: first day, and the day after the last.
PERIOD = ("2024-01-01", "2024-04-01")
TRIP_FEEDS = ("trip_feed_1", "trip_feed_2", "trip_feed_3")


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund in the trip feed, and whether the trip it reverses is there too."""
    return _charges.refund_matching(read_trip_tables(spark, TripInputs.in_folder(data_dir, TRIP_FEEDS).trips))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid trip, the next pickup in the zone where it ended."""
    return _movements.next_pickups(_stages.possible_trips(_conformed(spark, data_dir)))


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way at once on each date: the peak, its start and the mean."""
    return _movements.fleet_in_use(_stages.possible_trips(_conformed(spark, data_dir)))


def zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a zone's pickups are at most ten minutes apart."""
    return _movements.busy_spells(_stages.possible_trips(_conformed(spark, data_dir)))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest way between any two zones by typical trips, changes included."""
    return _zone_demand.travel_times(_trips(spark, data_dir))


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of dates in which a zone's level of demand stayed the same."""
    return _zone_demand.demand_shifts(_trips(spark, data_dir), *PERIOD)


def trip_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest column sets that identify a trip."""
    return _release.trip_key_columns(dedup_trips(spark, data_dir), f"{new_work_dir(spark, 'keys')}/trips")


def public_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in groups of at least ten, for publication."""
    trips = with_time_features(_stages.possible_trips(_conformed(spark, data_dir)))
    published, withheld = _release.public_groups(trips)
    log.info("%d trips withheld", withheld.first()[0])
    return published


def revenue_close_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup date from the streamed trip feed, closed thirty days after the date. The
    feed's files arrive one by one; the stream is started again for each."""
    from tripsift.streaming import revenue

    output = new_work_dir(spark, "revenue")
    files = [table_path(data_dir, t).rsplit("/", 1)[1] for t in TRIP_FEEDS]
    for n in range(1, len(files) + 1):
        revenue.run_revenue_stream(spark, data_dir.rstrip("/"), files[:n], output)
    clock = _feed(spark, data_dir).agg(F.max(revenue.DELIVERED)).first()[0]
    return revenue.revenue_by_date(spark.read.parquet(f"{output}/changes"), clock)


def _feed(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = TRIP_FEEDS) -> DataFrame:
    use_utc(spark)
    return reduce(DataFrame.unionByName, [_history.conformed_feed(read_table(spark, data_dir, t)) for t in tables])


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip of the feed with each status it has had, from a history that each delivery is added to."""
    history = _history.TripHistory(spark, f"{new_work_dir(spark, 'history')}/facts")
    for table in TRIP_FEEDS:
        history.add(_feed(spark, data_dir, (table,)))
    return history.statuses()


def final_trip_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted final trip counts of the seven days before each day of February and March."""
    forecast = _lateness.final_counts(_history.first_deliveries(_feed(spark, data_dir)), "2024-02-01", PERIOD[1]).checkpoint()
    log.info("squared errors: %s", _lateness.squared_errors(forecast).first().asDict())
    return forecast


def charge_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and by how much total charges differ from the sum of their parts."""
    tables = {t: read_table(spark, data_dir, t) for t in TRIP_TABLES}
    return _charges.charge_differences(tables)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on both trip layouts; the written trips, read back."""
    run = _clean.run_clean_job_in_folder(spark, data_dir)
    return spark.read.parquet(run.trips_path).select(*CLEAN_TRIP_COLUMNS)


def hourly_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job; the hourly speed summary it wrote, ordered by hour."""
    run = _clean.run_clean_job_in_folder(spark, data_dir)
    return spark.read.parquet(run.hourly_path).select(*HOURLY_COLUMNS).orderBy("pickup_hour")


def _conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean.conformed_trips(spark, TripInputs.in_folder(data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean.zones_of(spark, TripInputs.in_folder(data_dir))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audit.trip_ledger(_conformed(spark, data_dir), _zones(spark, data_dir))


def conformed_trip_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of both trip layouts conformed to the ten-column schema, with its table."""
    return _stages.conformed_union(_conformed(spark, data_dir))


def drop_null_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows without a missing value in the ten columns."""
    return _stages.complete_trips(_conformed(spark, data_dir))


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct complete trip across both layouts."""
    return _stages.distinct_trips(_conformed(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips with their duration, physically possible ones only."""
    return _stages.possible_trips(_conformed(spark, data_dir))


def trip_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup date, hour, weekday and duration of every conformed trip with both times."""
    return _stages.trip_time_features(_conformed(spark, data_dir))


def zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with pickup and dropoff borough and zone names."""
    return _stages.zone_enriched_trips(_conformed(spark, data_dir), _zones(spark, data_dir))


def speed_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded speed and its fixed-point form per distance and duration pair."""
    return _stages.speed_guarded_table(_stages.possible_trips(_conformed(spark, data_dir)))


def speed_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unguarded built-in speed per pair and whether it differs from the guarded one."""
    return _stages.speed_native_table(_stages.possible_trips(_conformed(spark, data_dir)))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage."""
    return _audit.cleaning_funnel(_ledger(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected conformed row with the first rule it fails, from the quarantine table that the
    cleaning job writes beside the trips."""
    run = _clean.run_clean_job_in_folder(spark, data_dir, quarantine=True)
    return spark.read.parquet(f"{run.output_root}/{QUARANTINE_FOLDER}")


def rejection_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per vendor and reason, with the share of the vendor's rows."""
    return _audit.rejection_by_vendor(_ledger(spark, data_dir))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered more than once, with copies per layout."""
    return _audit.duplicate_trip_report(_ledger(spark, data_dir))


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips lost to zone ids missing from the lookup, per id and role."""
    return _audit.unknown_zone_trips(_ledger(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per source table and conformed column."""
    return _audit.null_profile(_conformed(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus declared types per trip table and column, and values the casts change."""
    use_utc(spark)
    raw = {name: read_table(spark, data_dir, name) for name in TRIP_TABLES}
    return _audit.schema_drift_report(raw)


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids, placeholder names, blank or untrimmed text and missing service zones."""
    return _audit.zone_lookup_audit(_zones(spark, data_dir))


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table and pickup month, flagging months outside the covered period."""
    return _audit.late_trip_report(_conformed(spark, data_dir))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean.clean_trips_from_folder(spark, data_dir)


def vendor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume, distance, duration and revenue per meter vendor."""
    return _reports.vendor_daily_stats(_trips(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance and mean charge by number of passengers."""
    return _reports.passenger_count_distribution(_trips(spark, data_dir))


def trip_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips over five-mph speed bands."""
    return _reports.trip_speed_bands(_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups, dropoffs and net flow per zone."""
    return _reports.zone_net_flow(_trips(spark, data_dir))


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of fare per mile per pickup zone."""
    return _reports.fare_per_mile_by_zone(_trips(spark, data_dir))


def dropoff_borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between boroughs with each cell's share of its pickup borough."""
    return _reports.dropoff_borough_matrix(_trips(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips to and from airport zones with mean charge and duration."""
    return _reports.airport_trip_summary(_trips(spark, data_dir), _zones(spark, data_dir))


def hourly_speed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and exact mean speed per pickup date and hour."""
    return _reports.hourly_speed_by_date(_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest zone pairs with volume and mean speed."""
    return _reports.top_routes(_trips(spark, data_dir))


def daily_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, distance, money, mean duration and mean speed."""
    return _reports.daily_trip_volume(_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean duration and mean speed per weekday and hour."""
    return _reports.weekday_hour_profile(_trips(spark, data_dir))


def borough_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed and volume per pickup borough and hour."""
    return _reports.borough_hourly_speed(_trips(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix with volume and mean distance, duration and speed."""
    return _reports.zone_pair_flows(_trips(spark, data_dir))


def pickup_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare and total revenue and trip counts per pickup zone."""
    return _reports.pickup_zone_revenue(_trips(spark, data_dir))


def top_pickup_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup zones of each borough."""
    return _reports.top_pickup_zones_per_borough(_trips(spark, data_dir))


def daily_zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each date."""
    return _reports.daily_zone_rank(_trips(spark, data_dir))


def payment_mix_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's trips split across payment types."""
    return _reports.payment_mix_by_vendor(_trips(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in one-mile distance bins with mean speed."""
    return _reports.distance_histogram(_trips(spark, data_dir))


def speed_quantiles_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 90th percentile and extremes of speed per hour."""
    return _reports.speed_quantiles_per_hour(_trips(spark, data_dir))


def rolling_zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone and hour slot with a trailing 24-hour total."""
    return _reports.rolling_zone_volume(_trips(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour slots whose volume departs from the usual for that weekday and hour."""
    return _reports.hourly_volume_anomalies(_trips(spark, data_dir))


def zone_hour_speed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's hourly mean speed relative to its overall mean speed."""
    return _reports.zone_hour_speed_index(_trips(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based p50, p90 and p99 of speed per hour."""
    return _reports.approx_speed_quantiles(_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone pairs served per day."""
    return _reports.approx_distinct_routes(_trips(spark, data_dir))


def trailing_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone pairs served in the last 7 and 28 days, for each date with trips."""
    sketches = _routes.RouteSketches(spark, f"{new_work_dir(spark, 'routes')}/sketches")
    sketches.add(_trips(spark, data_dir))
    return sketches.trailing((7, 28))


def approx_heavy_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of all trips."""
    return _reports.approx_heavy_pickup_zones(_trips(spark, data_dir))


def _resource_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESOURCE_LOG).select("source", "line_no", "line")


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resources.parse_resource_samples(_resource_log(spark, data_dir))


def parse_resource_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw resource log lines parsed into node, CPU percent and memory in MiB."""
    return _samples(spark, data_dir)


def resource_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource log lines that do not parse fully, with a reason."""
    return _resources.resource_parse_errors(_resource_log(spark, data_dir))


def peak_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak CPU and memory per node for each resource log file."""
    return _resources.peak_resource_usage(_samples(spark, data_dir))


def resource_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample counts, mean and 95th percentile CPU, mean and peak memory per node."""
    return _resources.resource_usage_summary(_samples(spark, data_dir))


def resource_minute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute CPU and memory profile of each node through each monitored run."""
    return _resources.resource_minute_profile(_samples(spark, data_dir))


def run_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per framework: runs, failures, rows written, throughput and user-code overhead."""
    return _runs.run_log_report(read_table(spark, data_dir, RUN_LOG))


def run_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two frameworks' median run times per number of input files."""
    return _runs.run_speedup(read_table(spark, data_dir, RUN_LOG))


def clean_trips_udf_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with the speed computed by a per-row Python function."""
    run = _clean.run_clean_job_in_folder(spark, data_dir, _udf_speed.udf_speed_step())
    return spark.read.parquet(run.trips_path).select(*CLEAN_TRIP_COLUMNS)


def clean_trips_custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with a user function on batches of trips: it keeps the covered dates,
    fills missing passenger counts and adds the cost per passenger."""
    step = _batches.BatchStep(
        _hooks.cost_per_passenger,
        {"first_date": "2024-01-01", "last_date": "2024-03-31", "default_count": 1},
        "pyarrow",
        "cost_per_passenger double",
    )
    run = _clean.run_clean_job_in_folder(spark, data_dir, batch_step=step)
    return spark.read.parquet(run.trips_path)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with the built-in speed and with the Python speed, and compare the two
    output folders (IDENTICAL when trips and hourly tables agree)."""
    a = _clean.run_clean_job_in_folder(spark, data_dir)
    b = _clean.run_clean_job_in_folder(spark, data_dir, _udf_speed.udf_speed_step())
    return _compare.compare_runs(spark, a.output_root, b.output_root).to_frame(spark)


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent hash of the current-layout trip table."""
    return _reconcile.fingerprint(read_table(spark, data_dir, "taxi_trips"))


def speed_sum_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum speeds over the written trips with the built-in formula and with Python code."""
    run = _clean.run_clean_job_in_folder(spark, data_dir)
    trips = spark.read.parquet(run.trips_path)
    result = _benchmark.speed_sum_benchmark(trips, _udf_speed.python_speed)
    log.info("speed sums: %s", result)
    return result.to_frame(spark)


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips of both layouts passed through a pandas batch hook that drops
    incomplete rows and adds the distance in kilometres."""
    conformed = _conformed(spark, data_dir).drop("source_table")
    return _batches.map_batches(
        conformed, _hooks.complete_trips_in_km, "pandas", _hooks.METRIC_TRIP_SCHEMA
    )


def reload_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current layout into a table stored by pickup date, then merge the legacy
    layout as a re-delivery that replaces the dates it covers."""
    inputs = TripInputs.in_folder(data_dir)
    zones = _clean.zones_of(spark, inputs)
    root = new_work_dir(spark, "reload")
    table = _incremental.DatedTripTable(spark, f"{root}/trips")
    existing = _clean.clean_trips_frame(
        _clean.conformed_trips(spark, inputs.only("taxi_trips")), zones
    )
    table.replace_dates(existing)
    delivery = _clean.clean_trips_frame(
        _clean.conformed_trips(spark, inputs.only("taxi_trips_legacy")), zones
    )
    return _incremental.reload_trip_dates(table, delivery, f"{root}/avg_speed_per_hour")


def _stream_inputs(spark: SparkSession, data_dir: str):
    from tripsift.streaming import trips as streams

    inputs = TripInputs.in_folder(data_dir)
    zones = _clean.zones_of(spark, inputs)
    return streams, streams.trip_stream(spark, inputs.trips), zones, new_work_dir(spark, "stream")


def clean_trips_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip layouts cleaned as a stream into a Parquet sink; the drained sink."""
    streams, trips, zones, work = _stream_inputs(spark, data_dir)
    streams.run_clean_stream(streams.clean_stream(trips, zones), f"{work}/trips", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/trips").select(*CLEAN_TRIP_COLUMNS)


def hourly_speed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly speed table kept current while trips stream in; its drained state."""
    streams, trips, zones, work = _stream_inputs(spark, data_dir)
    streams.run_hourly_stream(
        streams.clean_stream(trips, zones), f"{work}/hourly", f"{work}/_checkpoint"
    )
    return streams.current_hourly(spark, f"{work}/hourly").select(*HOURLY_COLUMNS).orderBy("pickup_hour")


def stream_zone_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour slot counted continuously; the drained counts."""
    streams, trips, zones, work = _stream_inputs(spark, data_dir)
    streams.run_zone_hourly_stream(
        streams.clean_stream(trips, zones), f"{work}/changelog", f"{work}/_checkpoint"
    )
    return streams.latest_counts(spark.read.parquet(f"{work}/changelog"))


def late_row_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickup-zone counts over the trip stream with a two-hour lateness bound;
    the windows closed once the available input is consumed. Trips outside the covered period are
    stored apart, in ``outside_period`` beside the counts."""
    streams, trips, zones, work = _stream_inputs(spark, data_dir)
    outside = trips.where(~streams.in_period(PERIOD)).writeStream.format("parquet")
    streams.drain(spark, outside.option("path", f"{work}/outside_period"), f"{work}/_outside_checkpoint")
    counts = streams.late_dropping_counts(trips, zones, PERIOD).writeStream.format("parquet")
    query = streams.drain(spark, counts.option("path", f"{work}/counts"), f"{work}/_checkpoint")
    dropped = sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
    log.info("%d rows came after their hour had closed", dropped)
    return spark.read.parquet(f"{work}/counts")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones in the trip flow graph."""
    return _models.zone_flow_rank(_trips(spark, data_dir))


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones grouped by the shape of their 24-hour demand profile."""
    return _models.zone_clusters(_trips(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone for the last week of the covered period, from the weeks before."""
    return _models.zone_demand_forecast(_trips(spark, data_dir), PERIOD[0], "2024-03-25", days=7)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trip durations on January-February, predict March; the saved model lies in a
    fresh folder under the checkpoint folder."""
    report = _models.trip_duration_model(_trips(spark, data_dir), new_work_dir(spark, "model"))
    log.info("mean absolute error %s", {k: v for k, v in vars(report).items() if k != "predictions"})
    return report.predictions
