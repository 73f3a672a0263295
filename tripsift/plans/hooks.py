"""Batch functions for the cleaning job.

They receive batches of the ten conformed trip columns and may change values, columns and rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.compute as pc

KM_PER_MILE = 1.609344

METRIC_TRIP_SCHEMA = (
    "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count bigint, trip_distance double, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, total_amount double, distance_km double"
)


def complete_trips_in_km(batch, km_per_mile: float = KM_PER_MILE):
    """Drop rows with a missing value (NaN counts as missing) and add ``distance_km``."""
    kept = batch.dropna()
    doubles = kept[["trip_distance", "fare_amount", "total_amount"]]
    kept = kept[(doubles == doubles).all(axis=1)]
    kept = kept.assign(distance_km=kept["trip_distance"] * km_per_mile)
    return kept


def cost_per_passenger(trips: pa.Table, first_date: str, last_date: str, default_count: int) -> pa.Table:
    """Keep trips picked up from the first to the last date, both included, replace a missing
    passenger count, and add ``cost_per_passenger`` (the whole total below one passenger)."""
    pickup = trips["tpep_pickup_datetime"]
    start, last = (datetime.fromisoformat(d).replace(tzinfo=timezone.utc) for d in (first_date, last_date))
    inside = pc.and_(
        pc.greater_equal(pickup, pa.scalar(start, pickup.type)),
        pc.less(pickup, pa.scalar(last + timedelta(days=1), pickup.type)),
    )
    trips = trips.filter(inside)
    count = pc.fill_null(trips["passenger_count"], default_count)
    payers = pc.cast(pc.max_element_wise(count, 1), pa.float64(), safe=False)
    trips = trips.set_column(trips.schema.get_field_index("passenger_count"), "passenger_count", count)
    return trips.append_column("cost_per_passenger", pc.divide(trips["total_amount"], payers))
