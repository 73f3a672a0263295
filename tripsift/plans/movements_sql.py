"""Expected-result SQL (DuckDB dialect) for the movement reports and the closed revenue."""

from tripsift.plans.cleaning_sql import COMPLETE_SQL, CONFORMED_SQL, DISTINCT_SQL, VALID_SQL

VALID_WITH = "WITH " + ",".join([CONFORMED_SQL, COMPLETE_SQL, DISTINCT_SQL, VALID_SQL])

NEXT_PICKUP_WAIT_SQL = VALID_WITH + """,
pickups AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS next_pickup_datetime FROM valid)
SELECT v.* EXCLUDE (duration_sec), p.next_pickup_datetime,
       CAST(floor(epoch(p.next_pickup_datetime)) - floor(epoch(v.tpep_dropoff_datetime)) AS BIGINT) AS wait_sec
FROM valid v ASOF LEFT JOIN pickups p
  ON v.DOLocationID = p.zone AND v.tpep_dropoff_datetime <= p.next_pickup_datetime
"""

ZONE_BUSY_SPELLS_SQL = VALID_WITH + """,
marked AS (
  SELECT PULocationID, tpep_pickup_datetime AS t,
         CASE WHEN t - lag(t) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
  FROM valid WINDOW w AS (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY PULocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS spell FROM marked
)
SELECT PULocationID, min(t) AS spell_start, max(t) AS spell_end, count(*) AS trip_count
FROM numbered GROUP BY PULocationID, spell
"""

FLEET_IN_USE_SQL = VALID_WITH + """,
spans AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM valid),
days AS (
  SELECT d, sum(epoch_us(least(b, d + INTERVAL 1 DAY)) - epoch_us(greatest(a, d))) / 86400e6 AS mean_trips
  FROM (SELECT a, b, unnest([date_trunc('day', a), date_trunc('day', a) + INTERVAL 1 DAY]) AS d FROM spans)
  WHERE d < b GROUP BY d
), changes AS (
  SELECT t, sum(n) AS n FROM (SELECT a AS t, 1 AS n FROM spans UNION ALL SELECT b, -1 FROM spans UNION ALL SELECT d, 0 FROM days)
  GROUP BY t
), levels AS (SELECT t, sum(n) OVER (ORDER BY t) AS trips FROM changes)
SELECT strftime(d, '%Y-%m-%d') AS date, CAST(max(trips) AS BIGINT) AS peak_trips,
       arg_max(t, (trips, -epoch_us(t))) AS peak_start, any_value(mean_trips) AS mean_trips
FROM days JOIN levels ON date_trunc('day', t) = d GROUP BY d
"""

FEED_SQL = """
feed AS (
  SELECT * FROM trip_feed_1 UNION ALL SELECT * FROM trip_feed_2 UNION ALL SELECT * FROM trip_feed_3
), complete_feed AS (
  SELECT * FROM feed
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL
    AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL AND total_amount IS NOT NULL
    AND concat_ws(' ', trip_distance, fare_amount, total_amount) NOT ILIKE '%nan%'
), feed_trips AS (
  SELECT * EXCLUDE (delivered_at), min(delivered_at) AS known_from FROM complete_feed
  WHERE trip_distance > 0 AND trip_distance < 200 AND fare_amount >= 0 AND total_amount >= 0
    AND floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) BETWEEN 1 AND 21600
  GROUP BY ALL
), feed_refunds AS (
  SELECT * EXCLUDE (delivered_at) REPLACE (-fare_amount AS fare_amount, -total_amount AS total_amount),
         min(delivered_at) AS refund_known
  FROM complete_feed WHERE total_amount < 0 GROUP BY ALL
)"""
_SAME_TRIP = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID, "
    "DOLocationID, payment_type, fare_amount, total_amount"
)

REVENUE_CLOSE_SQL = "WITH " + FEED_SQL + f""",
dated AS (
  SELECT *, date_trunc('day', tpep_pickup_datetime) + INTERVAL 31 DAY AS closes
  FROM feed_trips LEFT JOIN feed_refunds USING ({_SAME_TRIP})
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       any_value(closes) <= (SELECT max(delivered_at) FROM feed) AS closed, count(*) AS trip_count,
       count(*) FILTER (coalesce(refund_known < closes, false)) AS refunded_trips,
       coalesce(sum(total_amount) FILTER (NOT coalesce(refund_known < closes, false)), 0) AS net_revenue
FROM dated WHERE known_from < closes GROUP BY pickup_date
"""

TRIP_HISTORY_SQL = "WITH " + FEED_SQL + f""",
matched AS (SELECT * FROM feed_trips LEFT JOIN feed_refunds USING ({_SAME_TRIP}))
SELECT * EXCLUDE (known_from, refund_known), 'charged' AS status, known_from, refund_known AS known_to
FROM matched WHERE refund_known IS NULL OR refund_known > known_from
UNION ALL
SELECT * EXCLUDE (known_from, refund_known), 'refunded', greatest(known_from, refund_known), NULL
FROM matched WHERE refund_known IS NOT NULL
"""
