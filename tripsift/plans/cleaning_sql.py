"""Expected-result SQL (DuckDB dialect) stating what the cleaning stages return.

Tests run these statements in DuckDB over the same Parquet tables, registered as views
under their table names, and compare with the Spark jobs. They state results, not plans:
nothing here runs in a job.

DuckDB's ``isnan`` misses NaN values with some bit patterns (it reports them as numbers),
so NaN is recognised by its text form here.
"""

import re

# Both trip layouts conformed to the ten typed columns, with the source table's name.
# Doubles read into bigint truncate toward zero; NaN, infinity and out-of-range become null.
_CURRENT_PART = """
  SELECT 'taxi_trips' AS source_table,
         CAST(VendorID AS BIGINT) AS VendorID,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         CAST(passenger_count AS BIGINT) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(PULocationID AS BIGINT) AS PULocationID,
         CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CAST(payment_type AS BIGINT) AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(total_amount AS DOUBLE) AS total_amount
  FROM taxi_trips"""

_LEGACY_PART = """
  SELECT 'taxi_trips_legacy' AS source_table,
         CAST(VendorID AS BIGINT) AS VendorID,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         CASE WHEN lower(CAST(passenger_count AS VARCHAR)) LIKE '%nan%' OR isinf(passenger_count)
                   OR abs(passenger_count) >= 9.2e18 THEN NULL
              ELSE CAST(trunc(passenger_count) AS BIGINT) END AS passenger_count,
         trip_distance,
         CAST(PULocationID AS BIGINT) AS PULocationID,
         CAST(DOLocationID AS BIGINT) AS DOLocationID,
         CASE WHEN lower(CAST(payment_type AS VARCHAR)) LIKE '%nan%' OR isinf(payment_type)
                   OR abs(payment_type) >= 9.2e18 THEN NULL
              ELSE CAST(trunc(payment_type) AS BIGINT) END AS payment_type,
         fare_amount,
         total_amount
  FROM taxi_trips_legacy"""

_PARTS = {"taxi_trips": _CURRENT_PART, "taxi_trips_legacy": _LEGACY_PART}


def conformed_sql(tables: tuple[str, ...] = ("taxi_trips", "taxi_trips_legacy")) -> str:
    """The ``conformed`` CTE over the named trip tables."""
    return "\nconformed AS (" + "\n  UNION ALL".join(_PARTS[t] for t in tables) + "\n)"


CONFORMED_SQL = conformed_sql()

COMPLETE_SQL = """
complete AS (
  SELECT * EXCLUDE (source_table) FROM conformed
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
    AND trip_distance IS NOT NULL AND NOT lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%'
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
    AND fare_amount IS NOT NULL AND NOT lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%'
    AND total_amount IS NOT NULL AND NOT lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%'
)"""

DISTINCT_SQL = """
distinct_trips AS (SELECT DISTINCT * FROM complete)"""

VALID_SQL = """
valid AS (
  SELECT * FROM (
    SELECT *, CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000) AS BIGINT)
              - CAST(floor(epoch_us(tpep_pickup_datetime) / 1000000) AS BIGINT) AS duration_sec
    FROM distinct_trips)
  WHERE trip_distance > 0 AND trip_distance < 200 AND duration_sec > 0
    AND duration_sec <= 21600 AND fare_amount >= 0 AND total_amount >= 0
)"""

ZONED_SQL = """
zoned AS (
  SELECT v.*, strftime(v.tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
         CAST(hour(v.tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
         CAST(dayofweek(v.tpep_pickup_datetime) + 1 AS BIGINT) AS pickup_dow,
         pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
  FROM valid v
  JOIN taxi_zones pz ON pz.LocationID = v.PULocationID
  JOIN taxi_zones dz ON dz.LocationID = v.DOLocationID
)"""

# Python's round(v, 4) rounds the exact binary value; printf('%.4f') does the same.
CLEAN_SQL = """
clean AS (
  SELECT VendorID, passenger_count, trip_distance, PULocationID, DOLocationID, payment_type,
         fare_amount, total_amount, pickup_date, pickup_hour, pickup_dow, duration_sec,
         pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
         CAST(printf('%.4f', v) AS DOUBLE) AS avg_speed_mph
  FROM (SELECT *, trip_distance / (duration_sec / 3600e0) AS v FROM zoned)
  WHERE v <= 100
)"""



def clean_with(tables: tuple[str, ...] = ("taxi_trips", "taxi_trips_legacy")) -> str:
    """A WITH clause ending in the ``clean`` CTE: the cleaned trips of the named tables."""
    return "WITH " + ",".join(
        [conformed_sql(tables), COMPLETE_SQL, DISTINCT_SQL, VALID_SQL, ZONED_SQL, CLEAN_SQL]
    )


CLEAN_WITH = clean_with()

CONFORMED_TRIP_UNION_SQL = "WITH " + CONFORMED_SQL + "\nSELECT * FROM conformed"

DROP_NULL_NAN_SQL = "WITH " + ",".join([CONFORMED_SQL, COMPLETE_SQL]) + "\nSELECT * FROM complete"

DEDUP_TRIPS_SQL = (
    "WITH " + ",".join([CONFORMED_SQL, COMPLETE_SQL, DISTINCT_SQL])
    + "\nSELECT * FROM distinct_trips"
)

VALID_TRIPS_SQL = (
    "WITH " + ",".join([CONFORMED_SQL, COMPLETE_SQL, DISTINCT_SQL, VALID_SQL])
    + "\nSELECT * FROM valid"
)

ZONE_ENRICH_SQL = (
    "WITH " + ",".join([CONFORMED_SQL, COMPLETE_SQL, DISTINCT_SQL, VALID_SQL, ZONED_SQL])
    + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount, duration_sec,
       pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM zoned"""
)

CLEAN_TRIPS_SQL = CLEAN_WITH + "\nSELECT * FROM clean"

HOURLY_AVG_SPEED_SQL = CLEAN_WITH + """
SELECT pickup_hour, trip_count, (s / trip_count) / 10000 AS avg_speed_mph
FROM (SELECT pickup_hour, count(*) AS trip_count,
             CAST(sum(CAST(round(avg_speed_mph * 10000) AS BIGINT)) AS BIGINT) AS s
      FROM clean GROUP BY pickup_hour)
ORDER BY pickup_hour"""

TRIP_TIME_FEATURES_SQL = "WITH " + CONFORMED_SQL + """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS pickup_dow,
       CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000) AS BIGINT)
         - CAST(floor(epoch_us(tpep_pickup_datetime) / 1000000) AS BIGINT) AS duration_sec
FROM conformed
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"""

_VALID_WITH = "WITH " + ",".join([CONFORMED_SQL, COMPLETE_SQL, DISTINCT_SQL, VALID_SQL])

SPEED_GUARDED_SQL = _VALID_WITH + """
SELECT trip_distance, duration_sec,
       CASE WHEN v <= 100 THEN CAST(printf('%.4f', v) AS DOUBLE) END AS avg_speed_mph,
       CASE WHEN v <= 100 THEN CAST(round(CAST(printf('%.4f', v) AS DOUBLE) * 10000) AS BIGINT)
       END AS speed_e4
FROM (SELECT DISTINCT trip_distance, duration_sec,
             trip_distance / (duration_sec / 3600e0) AS v FROM valid)"""

# Spark's round works on the shortest decimal text of a double, half away from zero.
SPEED_NATIVE_SQL = _VALID_WITH + """
SELECT trip_distance, duration_sec, native AS speed_native,
       guarded IS NULL OR native <> guarded AS differs
FROM (SELECT trip_distance, duration_sec,
             CAST(round(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS native,
             CASE WHEN v <= 100 THEN CAST(printf('%.4f', v) AS DOUBLE) END AS guarded
      FROM (SELECT DISTINCT trip_distance, duration_sec,
                   trip_distance / (duration_sec / 3600e0) AS v FROM valid))"""

# Conformed rows grouped on all ten columns, with the first rule each distinct row fails.
_LEDGER_SQL = """
grouped AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         PULocationID, DOLocationID, payment_type, fare_amount, total_amount,
         count(*) AS copies,
         count(*) FILTER (WHERE source_table = 'taxi_trips') AS in_current,
         count(*) FILTER (WHERE source_table = 'taxi_trips_legacy') AS in_legacy
  FROM conformed GROUP BY ALL
),
zone_mult AS (SELECT LocationID, count(*) AS listings FROM taxi_zones GROUP BY LocationID),
ledger AS (
  SELECT g.*,
    (VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
     AND tpep_dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL
     AND trip_distance IS NOT NULL AND NOT lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan%'
     AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
     AND fare_amount IS NOT NULL AND NOT lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%'
     AND total_amount IS NOT NULL AND NOT lower(CAST(total_amount AS VARCHAR)) LIKE '%nan%')
      AS complete,
    CAST(floor(epoch_us(tpep_dropoff_datetime) / 1000000) AS BIGINT)
      - CAST(floor(epoch_us(tpep_pickup_datetime) / 1000000) AS BIGINT) AS duration_sec,
    coalesce(pz.listings, 0) AS pu_mult, coalesce(dz.listings, 0) AS do_mult
  FROM grouped g
  LEFT JOIN zone_mult pz ON pz.LocationID = g.PULocationID
  LEFT JOIN zone_mult dz ON dz.LocationID = g.DOLocationID
),
reasons AS (
  SELECT *, CASE WHEN NOT complete THEN NULL
    WHEN NOT (trip_distance > 0 AND trip_distance < 200) THEN 'distance'
    WHEN NOT (duration_sec > 0 AND duration_sec <= 21600) THEN 'duration'
    WHEN fare_amount < 0 THEN 'fare'
    WHEN total_amount < 0 THEN 'total'
    WHEN pu_mult = 0 THEN 'pickup_zone'
    WHEN do_mult = 0 THEN 'dropoff_zone'
    WHEN trip_distance / (duration_sec / 3600e0) > 100 THEN 'speed' END AS reason
  FROM ledger
),
rejected_counts AS (
  SELECT * EXCLUDE (n), n FROM (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, total_amount,
           'null_or_nan' AS reason, copies AS n FROM reasons WHERE NOT complete
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, total_amount,
           'duplicate', copies - 1 FROM reasons WHERE complete AND copies > 1
    UNION ALL
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, total_amount,
           reason, 1 FROM reasons WHERE complete AND reason IS NOT NULL)
)"""

_LEDGER_WITH = "WITH " + ",".join([CONFORMED_SQL, _LEDGER_SQL])

REJECTED_TRIPS_SQL = _LEDGER_WITH + """
SELECT * EXCLUDE (n, i) FROM rejected_counts, range(n) AS t(i)"""

CLEANING_FUNNEL_SQL = _LEDGER_WITH + """
SELECT stage, stage_order, rows FROM (
  SELECT 'raw' AS stage, 1 AS stage_order, CAST(sum(copies) AS BIGINT) AS rows FROM reasons
  UNION ALL SELECT 'complete', 2, CAST(sum(copies) FILTER (WHERE complete) AS BIGINT) FROM reasons
  UNION ALL SELECT 'distinct', 3, count(*) FILTER (WHERE complete) FROM reasons
  UNION ALL SELECT 'valid', 4, count(*) FILTER (WHERE complete AND (reason IS NULL
      OR reason IN ('pickup_zone', 'dropoff_zone', 'speed'))) FROM reasons
  UNION ALL SELECT 'zoned', 5, CAST(coalesce(sum(pu_mult * do_mult) FILTER (WHERE complete AND
      (reason IS NULL OR reason IN ('pickup_zone', 'dropoff_zone', 'speed'))), 0) AS BIGINT)
      FROM reasons
  UNION ALL SELECT 'speed_ok', 6, CAST(coalesce(sum(pu_mult * do_mult) FILTER (WHERE complete
      AND reason IS NULL), 0) AS BIGINT) FROM reasons)
ORDER BY stage_order"""

REJECTION_BY_VENDOR_SQL = _LEDGER_WITH + """
SELECT r.VendorID, r.reason, r.rejected, v.vendor_rows, r.rejected / v.vendor_rows AS share
FROM (SELECT VendorID, reason, CAST(sum(n) AS BIGINT) AS rejected
      FROM rejected_counts GROUP BY ALL) r
JOIN (SELECT VendorID, CAST(sum(copies) AS BIGINT) AS vendor_rows FROM reasons GROUP BY ALL) v
  ON r.VendorID IS NOT DISTINCT FROM v.VendorID"""

DUPLICATE_TRIP_REPORT_SQL = _LEDGER_WITH + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       PULocationID, DOLocationID, payment_type, fare_amount, total_amount,
       copies, in_current, in_legacy
FROM reasons WHERE complete AND copies > 1"""

UNKNOWN_ZONE_TRIPS_SQL = _LEDGER_WITH + """
SELECT 'pickup' AS role, PULocationID AS location_id, count(*) AS trips FROM reasons
WHERE complete AND trip_distance > 0 AND trip_distance < 200 AND duration_sec > 0
  AND duration_sec <= 21600 AND fare_amount >= 0 AND total_amount >= 0 AND pu_mult = 0
GROUP BY PULocationID
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM reasons
WHERE complete AND trip_distance > 0 AND trip_distance < 200 AND duration_sec > 0
  AND duration_sec <= 21600 AND fare_amount >= 0 AND total_amount >= 0 AND do_mult = 0
GROUP BY DOLocationID"""

NULL_PROFILE_SQL = "WITH " + CONFORMED_SQL + """
SELECT source_table, column_name, rows, nulls, nans, nulls / rows AS null_share FROM (
  SELECT source_table, column_name, count(*) AS rows,
         count(*) FILTER (WHERE v IS NULL) AS nulls,
         count(*) FILTER (WHERE is_double AND lower(v) LIKE '%nan%') AS nans
  FROM (
    SELECT source_table, unnest([
      {'column_name': 'VendorID', 'v': CAST(VendorID AS VARCHAR), 'is_double': false},
      {'column_name': 'tpep_pickup_datetime', 'v': CAST(tpep_pickup_datetime AS VARCHAR), 'is_double': false},
      {'column_name': 'tpep_dropoff_datetime', 'v': CAST(tpep_dropoff_datetime AS VARCHAR), 'is_double': false},
      {'column_name': 'passenger_count', 'v': CAST(passenger_count AS VARCHAR), 'is_double': false},
      {'column_name': 'trip_distance', 'v': CAST(trip_distance AS VARCHAR), 'is_double': true},
      {'column_name': 'PULocationID', 'v': CAST(PULocationID AS VARCHAR), 'is_double': false},
      {'column_name': 'DOLocationID', 'v': CAST(DOLocationID AS VARCHAR), 'is_double': false},
      {'column_name': 'payment_type', 'v': CAST(payment_type AS VARCHAR), 'is_double': false},
      {'column_name': 'fare_amount', 'v': CAST(fare_amount AS VARCHAR), 'is_double': true},
      {'column_name': 'total_amount', 'v': CAST(total_amount AS VARCHAR), 'is_double': true}
    ], recursive := true)
    FROM conformed)
  GROUP BY source_table, column_name)"""

ZONE_LOOKUP_AUDIT_SQL = """
WITH per_id AS (
  SELECT LocationID, count(*) AS rows_listed,
         bool_or(Borough IN ('N/A', 'Unknown') OR Zone IN ('N/A', 'Unknown')) AS placeholder,
         bool_or(regexp_full_match(Zone, '\\s*')) AS blank_zone,
         bool_or(regexp_matches(Borough, '^\\s|\\s$') OR regexp_matches(Zone, '^\\s|\\s$'))
           AS untrimmed,
         bool_or(service_zone IS NULL) AS null_service_zone
  FROM taxi_zones GROUP BY LocationID)
SELECT LocationID, 'repeated_id' AS issue, rows_listed FROM per_id WHERE rows_listed > 1
UNION ALL SELECT LocationID, 'placeholder', rows_listed FROM per_id WHERE placeholder
UNION ALL SELECT LocationID, 'blank_zone', rows_listed FROM per_id WHERE blank_zone
UNION ALL SELECT LocationID, 'untrimmed', rows_listed FROM per_id WHERE untrimmed
UNION ALL SELECT LocationID, 'null_service_zone', rows_listed FROM per_id WHERE null_service_zone"""

LATE_TRIP_REPORT_SQL = "WITH " + CONFORMED_SQL + """
SELECT source_table, strftime(m, '%Y-%m') AS pickup_month, count(*) AS rows,
       m >= TIMESTAMP '2024-01-01 00:00:00'
         AND m + INTERVAL 1 MONTH <= TIMESTAMP '2024-04-01 00:00:00' AS in_period
FROM (SELECT source_table, date_trunc('month', tpep_pickup_datetime) AS m FROM conformed
      WHERE tpep_pickup_datetime IS NOT NULL)
GROUP BY source_table, m"""

_CTE_NAMES = ("conformed", "complete", "distinct_trips", "valid", "zoned", "clean")


def _renamed(sql: str, prefix: str) -> str:
    for name in _CTE_NAMES:
        sql = re.sub(rf"\b{name}\b", prefix + name, sql)
    return sql


# Cleaned trips of the current layout, with every pickup date the legacy delivery covers
# replaced by the legacy delivery's own cleaned trips.
RELOAD_TRIP_DATES_SQL = (
    _renamed(clean_with(("taxi_trips",)), "existing_")
    + ","
    + clean_with(("taxi_trips_legacy",))[len("WITH "):]
    + """
SELECT * FROM clean
UNION ALL
SELECT * FROM existing_clean
WHERE pickup_date NOT IN (SELECT DISTINCT pickup_date FROM clean)"""
)
