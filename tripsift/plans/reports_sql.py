"""Expected-result SQL (DuckDB dialect) for the reports over cleaned trips.

Each statement extends the cleaned-trips statement of ``cleaning_sql``; tests compare the
reports with these results over the same tables.
"""

from tripsift.plans.cleaning_sql import CLEAN_WITH

_E4 = "CAST(round(avg_speed_mph * 10000) AS BIGINT)"
_MEAN_SPEED = f"(CAST(sum({_E4}) AS DOUBLE) / count(*)) / 10000"

VENDOR_DAILY_STATS_SQL = CLEAN_WITH + """
SELECT VendorID, pickup_date, count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       avg(duration_sec) AS avg_duration_sec, sum(total_amount) AS total_sum
FROM clean GROUP BY ALL"""

PASSENGER_COUNT_DISTRIBUTION_SQL = CLEAN_WITH + """
SELECT passenger_count, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER () AS share,
       avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_total
FROM clean GROUP BY passenger_count"""

TRIP_SPEED_BANDS_SQL = CLEAN_WITH + """
SELECT CAST(5 * floor(avg_speed_mph / 5) AS BIGINT) AS band_mph, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER () AS share, avg(trip_distance) AS avg_distance
FROM clean GROUP BY 1"""

ZONE_NET_FLOW_SQL = CLEAN_WITH + """
SELECT location_id, pickup_date, CAST(sum(p) AS BIGINT) AS pickups,
       CAST(sum(d) AS BIGINT) AS dropoffs, CAST(sum(d) - sum(p) AS BIGINT) AS net_flow
FROM (SELECT PULocationID AS location_id, pickup_date, 1 AS p, 0 AS d FROM clean
      UNION ALL SELECT DOLocationID, pickup_date, 0, 1 FROM clean)
GROUP BY ALL"""

FARE_PER_MILE_BY_ZONE_SQL = CLEAN_WITH + """
SELECT PULocationID, count(*) AS trip_count,
       quantile_disc(fare_amount / trip_distance, 0.5) AS median_fpm,
       quantile_disc(fare_amount / trip_distance, 0.9) AS p90_fpm
FROM clean GROUP BY ALL"""

DROPOFF_BOROUGH_MATRIX_SQL = CLEAN_WITH + """
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share,
       avg(trip_distance) AS avg_distance
FROM clean GROUP BY pickup_borough, dropoff_borough"""

AIRPORT_TRIP_SUMMARY_SQL = CLEAN_WITH + """,
airports AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
flagged AS (
  SELECT c.*, CASE WHEN c.PULocationID IN (SELECT LocationID FROM airports) THEN 'from_airport'
                   WHEN c.DOLocationID IN (SELECT LocationID FROM airports) THEN 'to_airport'
              END AS direction
  FROM clean c)
SELECT direction,
       CASE WHEN direction = 'from_airport' THEN PULocationID ELSE DOLocationID END AS location_id,
       count(*) AS trip_count, avg(total_amount) AS avg_total,
       avg(duration_sec) AS avg_duration_sec
FROM flagged WHERE direction IS NOT NULL GROUP BY 1, 2"""

HOURLY_SPEED_BY_DATE_SQL = CLEAN_WITH + f"""
SELECT pickup_date, pickup_hour, count(*) AS trip_count, {_MEAN_SPEED} AS avg_speed_mph
FROM clean GROUP BY ALL"""

TOP_ROUTES_SQL = CLEAN_WITH + """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, PULocationID, DOLocationID) AS INTEGER)
         AS rank, PULocationID, DOLocationID, trip_count, avg_speed_mph
FROM (SELECT PULocationID, DOLocationID, count(*) AS trip_count,
             avg(avg_speed_mph) AS avg_speed_mph FROM clean GROUP BY ALL)
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 20"""

DAILY_TRIP_VOLUME_SQL = CLEAN_WITH + f"""
SELECT pickup_date, count(*) AS trip_count, sum(trip_distance) AS total_distance,
       sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum,
       avg(duration_sec) AS avg_duration_sec, {_MEAN_SPEED} AS avg_speed_mph
FROM clean GROUP BY ALL"""

WEEKDAY_HOUR_PROFILE_SQL = CLEAN_WITH + f"""
SELECT pickup_dow, pickup_hour, count(*) AS trip_count, avg(duration_sec) AS avg_duration_sec,
       {_MEAN_SPEED} AS avg_speed_mph
FROM clean GROUP BY ALL"""

BOROUGH_HOURLY_SPEED_SQL = CLEAN_WITH + f"""
SELECT pickup_borough, pickup_hour, count(*) AS trip_count, {_MEAN_SPEED} AS avg_speed_mph
FROM clean GROUP BY ALL"""

ZONE_PAIR_FLOWS_SQL = CLEAN_WITH + f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       avg(duration_sec) AS avg_duration_sec, {_MEAN_SPEED} AS avg_speed_mph
FROM clean GROUP BY ALL"""

PICKUP_ZONE_REVENUE_SQL = CLEAN_WITH + """
SELECT PULocationID, pickup_borough, pickup_zone, count(*) AS trip_count,
       sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum,
       sum(total_amount) / count(*) AS mean_total
FROM clean GROUP BY ALL"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = CLEAN_WITH + """
SELECT pickup_borough, CAST(rank AS INTEGER) AS rank, PULocationID, trip_count FROM (
  SELECT pickup_borough, PULocationID, count(*) AS trip_count,
         row_number() OVER (PARTITION BY pickup_borough
                            ORDER BY count(*) DESC, PULocationID) AS rank
  FROM clean GROUP BY pickup_borough, PULocationID)
WHERE rank <= 5"""

DAILY_ZONE_RANK_SQL = CLEAN_WITH + """
SELECT pickup_date, CAST(rank AS INTEGER) AS rank, PULocationID, trip_count, share FROM (
  SELECT pickup_date, PULocationID, count(*) AS trip_count,
         count(*) / sum(count(*)) OVER (PARTITION BY pickup_date) AS share,
         row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, PULocationID) AS rank
  FROM clean GROUP BY pickup_date, PULocationID)
WHERE rank <= 10"""

PAYMENT_MIX_BY_VENDOR_SQL = CLEAN_WITH + """
SELECT VendorID, payment_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY VendorID) AS share,
       avg(total_amount) AS mean_total
FROM clean GROUP BY VendorID, payment_type"""

DISTANCE_HISTOGRAM_SQL = CLEAN_WITH + f"""
SELECT CAST(least(floor(trip_distance), 50) AS BIGINT) AS bin, count(*) AS trip_count,
       {_MEAN_SPEED} AS avg_speed_mph, count(*) / sum(count(*)) OVER () AS share
FROM clean GROUP BY 1"""

SPEED_QUANTILES_PER_HOUR_SQL = CLEAN_WITH + """
SELECT pickup_hour, count(*) AS trip_count, min(avg_speed_mph) AS min_mph,
       quantile_disc(avg_speed_mph, 0.5) AS median_mph,
       quantile_disc(avg_speed_mph, 0.9) AS p90_mph, max(avg_speed_mph) AS max_mph
FROM clean GROUP BY ALL"""

ROLLING_ZONE_VOLUME_SQL = CLEAN_WITH + """
SELECT PULocationID, pickup_date, pickup_hour, trip_count,
       CAST(sum(trip_count) OVER (PARTITION BY PULocationID ORDER BY slot
                                  RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS trips_24h
FROM (SELECT PULocationID, pickup_date, pickup_hour, count(*) AS trip_count,
             (CAST(pickup_date AS DATE) - DATE '1970-01-01') * 24 + pickup_hour AS slot
      FROM clean GROUP BY ALL)"""

HOURLY_VOLUME_ANOMALIES_SQL = CLEAN_WITH + """
SELECT *, coalesce(abs(z) > 3, false) AS anomaly FROM (
  SELECT *, CASE WHEN baseline_std <> 0 THEN (trip_count - baseline_mean) / baseline_std END AS z
  FROM (
    SELECT pickup_date, pickup_hour, pickup_dow, trip_count,
           avg(trip_count) OVER w AS baseline_mean, stddev_pop(trip_count) OVER w AS baseline_std
    FROM (SELECT pickup_date, pickup_hour, pickup_dow, count(*) AS trip_count
          FROM clean GROUP BY ALL)
    WINDOW w AS (PARTITION BY pickup_dow, pickup_hour)))"""

ZONE_HOUR_SPEED_INDEX_SQL = CLEAN_WITH + f"""
SELECT *, CASE WHEN zone_avg_speed_mph <> 0 THEN avg_speed_mph / zone_avg_speed_mph END
         AS speed_index
FROM (
  SELECT PULocationID, pickup_hour, count(*) AS trip_count, {_MEAN_SPEED} AS avg_speed_mph,
         (CAST(sum(sum({_E4})) OVER (PARTITION BY PULocationID) AS DOUBLE)
          / sum(count(*)) OVER (PARTITION BY PULocationID)) / 10000 AS zone_avg_speed_mph
  FROM clean GROUP BY PULocationID, pickup_hour)"""

STREAM_ZONE_HOURLY_COUNTS_SQL = CLEAN_WITH + """
SELECT PULocationID, pickup_date, pickup_hour, count(*) AS trip_count
FROM clean GROUP BY ALL"""
