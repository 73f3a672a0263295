"""The trip schema the cleaning works on, and the column order of its outputs."""

from __future__ import annotations

# The ten raw columns the cleaning uses, with the type each is conformed to. Files from
# different years store them with different physical types (int, long or double).
TRIP_COLUMNS: dict[str, str] = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "total_amount": "double",
}

CONFORMED = list(TRIP_COLUMNS)
DOUBLE_COLUMNS = [c for c, t in TRIP_COLUMNS.items() if t == "double"]
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns of the cleaned trips table, in output order. Both timestamps are dropped.
CLEAN_TRIP_COLUMNS = [
    "VendorID", "passenger_count", "trip_distance", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "total_amount", "pickup_date", "pickup_hour",
    "pickup_dow", "duration_sec", "pickup_borough", "pickup_zone",
    "dropoff_borough", "dropoff_zone", "avg_speed_mph",
]

HOURLY_COLUMNS = ["pickup_hour", "trip_count", "avg_speed_mph"]

# Names of the two output folders under a run's output root.
TRIPS_FOLDER = "trips"
HOURLY_FOLDER = "avg_speed_per_hour"
QUARANTINE_FOLDER = "rejected_trips"
