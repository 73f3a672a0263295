"""Small hand-built trip and zone rows for tests. All values are made up for the tests."""

from datetime import datetime, timedelta

TRIP_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count bigint, trip_distance double, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, total_amount double"
)
ZONE_DDL = "LocationID bigint, Borough string, Zone string, service_zone string"

BASE_PICKUP = datetime(2024, 1, 7, 8, 0, 0)


def trip(**changes):
    """The base trip (Sunday 08:00, 600 s, 2.5 miles, zones 1 to 2, fare 10, total 12.5)
    with some fields changed; ``seconds`` sets the duration."""
    seconds = changes.pop("seconds", 600)
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": BASE_PICKUP,
        "passenger_count": 1,
        "trip_distance": 2.5,
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 12.5,
    }
    row.update(changes)
    if "tpep_dropoff_datetime" not in row:
        pickup = row["tpep_pickup_datetime"]
        row["tpep_dropoff_datetime"] = None if pickup is None else pickup + timedelta(seconds=seconds)
    order = [c.split()[0] for c in TRIP_DDL.split(", ")]
    return tuple(row[c] for c in order)


ZONES = [
    (1, "Eastbank", "Fairhaven Flats", "Core Zone"),
    (2, "Northgate", "Glenrock Docks", "Core Zone"),
    (3, "N/A", "", None),
    (4, "Westfield", "Airport Field", "Airports"),
    (4, "Westfield", "Airport Field", "Airports East"),
]


def frames(spark, trips, zones=ZONES):
    return (
        spark.createDataFrame(trips, TRIP_DDL),
        spark.createDataFrame(zones, ZONE_DDL),
    )
