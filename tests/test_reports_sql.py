"""Jobs at sf0.01 against the expected-result SQL stated beside them (DuckDB)."""

import os

import pytest

from tests.conftest import duck
from tests.frames import assert_same_rows
from tripsift import jobs
from tripsift.plans import cleaning_sql, movements_sql, reports_sql, resources_sql

CASES = [
    ("clean_trips", cleaning_sql.CLEAN_TRIPS_SQL),
    ("hourly_avg_speed", cleaning_sql.HOURLY_AVG_SPEED_SQL),
    ("conformed_trip_union", cleaning_sql.CONFORMED_TRIP_UNION_SQL),
    ("zone_enrich", cleaning_sql.ZONE_ENRICH_SQL),
    ("speed_guarded", cleaning_sql.SPEED_GUARDED_SQL),
    ("speed_native", cleaning_sql.SPEED_NATIVE_SQL),
    ("cleaning_funnel", cleaning_sql.CLEANING_FUNNEL_SQL),
    ("rejected_trips", cleaning_sql.REJECTED_TRIPS_SQL),
    ("rejection_by_vendor", cleaning_sql.REJECTION_BY_VENDOR_SQL),
    ("duplicate_trip_report", cleaning_sql.DUPLICATE_TRIP_REPORT_SQL),
    ("null_profile", cleaning_sql.NULL_PROFILE_SQL),
    ("zone_lookup_audit", cleaning_sql.ZONE_LOOKUP_AUDIT_SQL),
    ("reload_trip_dates", cleaning_sql.RELOAD_TRIP_DATES_SQL),
    ("fare_per_mile_by_zone", reports_sql.FARE_PER_MILE_BY_ZONE_SQL),
    ("speed_quantiles_per_hour", reports_sql.SPEED_QUANTILES_PER_HOUR_SQL),
    ("top_routes", reports_sql.TOP_ROUTES_SQL),
    ("rolling_zone_volume", reports_sql.ROLLING_ZONE_VOLUME_SQL),
    ("hourly_volume_anomalies", reports_sql.HOURLY_VOLUME_ANOMALIES_SQL),
    ("daily_zone_rank", reports_sql.DAILY_ZONE_RANK_SQL),
    ("zone_hour_speed_index", reports_sql.ZONE_HOUR_SPEED_INDEX_SQL),
    ("airport_trip_summary", reports_sql.AIRPORT_TRIP_SUMMARY_SQL),
    ("resource_usage_summary", resources_sql.RESOURCE_USAGE_SUMMARY_SQL),
    ("resource_parse_errors", resources_sql.RESOURCE_PARSE_ERRORS_SQL),
    ("resource_minute_profile", resources_sql.RESOURCE_MINUTE_PROFILE_SQL),
    ("peak_resource_usage", resources_sql.PEAK_RESOURCE_USAGE_SQL),
    ("run_speedup", resources_sql.RUN_SPEEDUP_SQL),
    ("next_pickup_wait", movements_sql.NEXT_PICKUP_WAIT_SQL),
    ("fleet_in_use", movements_sql.FLEET_IN_USE_SQL),
    ("zone_busy_spells", movements_sql.ZONE_BUSY_SPELLS_SQL),
    ("revenue_close_stream", movements_sql.REVENUE_CLOSE_SQL),
    ("trip_history", movements_sql.TRIP_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf01, name, sql):
    got = getattr(jobs, name)(spark, sf01).toPandas()
    exp = duck(sf01).execute(sql).df()
    assert_same_rows(got, exp)


@pytest.mark.parametrize("name,sql", [
    ("clean_trips", cleaning_sql.CLEAN_TRIPS_SQL),
    ("rejected_trips", cleaning_sql.REJECTED_TRIPS_SQL),
    ("parse_resource_samples", resources_sql.PARSE_RESOURCE_SAMPLES_SQL),
])
def test_odd_tables(spark, data_root, name, sql):
    """The odd copy of the tables: nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    got = getattr(jobs, name)(spark, odd).toPandas()
    exp = duck(odd).execute(sql).df()
    assert_same_rows(got, exp)


def test_funnel_never_grows_before_zones(spark, sf01):
    rows = {r.stage: r.rows for r in jobs.cleaning_funnel(spark, sf01).collect()}
    assert rows["raw"] >= rows["complete"] >= rows["distinct"] >= rows["valid"]
    assert rows["speed_ok"] == jobs.clean_trips(spark, sf01).count()
