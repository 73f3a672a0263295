"""Attaching zone names: one lookup table used in two roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = {
    "pickup": ("PULocationID", "pickup_borough", "pickup_zone"),
    "dropoff": ("DOLocationID", "dropoff_borough", "dropoff_zone"),
}


def zone_role(zones: DataFrame, role: str) -> DataFrame:
    """The lookup renamed for one role: ``LocationID, Borough, Zone`` become the trip's id
    column and the role's borough and zone names."""
    key, borough, zone = ROLES[role]
    return zones.select(
        F.col("LocationID").alias(key), F.col("Borough").alias(borough), F.col("Zone").alias(zone)
    )


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner-join the lookup on the pickup id, then on the dropoff id.

    Names are copied verbatim. An id missing from the lookup drops the trip; an id listed
    twice yields a row per listing. A lookup below Spark's broadcast threshold is sent
    to every executor, so that the trips are not shuffled.
    """
    return trips.join(zone_role(zones, "pickup"), "PULocationID").join(zone_role(zones, "dropoff"), "DOLocationID")
