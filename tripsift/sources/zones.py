"""The zone lookup: a small dimension table mapping LocationID to borough and zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from Parquet or from a CSV file with a header row.

    Names are kept verbatim: ``N/A`` and ``Unknown`` are real values, and an empty name
    stays an empty string (the CSV reader would otherwise turn it into null).
    ``LocationID`` is read as bigint; ``service_zone`` may be absent or null.
    """
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).option("nullValue", None).csv(path)
        raw = raw.select(
            F.col("LocationID").try_cast("bigint").alias("LocationID"),
            F.coalesce(F.col("Borough"), F.lit("")).alias("Borough"),
            F.coalesce(F.col("Zone"), F.lit("")).alias("Zone"),
            (F.col("service_zone") if "service_zone" in raw.columns else F.lit(None))
            .cast("string")
            .alias("service_zone"),
        )
        return raw
    raw = spark.read.parquet(path)
    return raw.select(
        F.col("LocationID").cast("bigint").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        (F.col("service_zone") if "service_zone" in raw.columns else F.lit(None))
        .cast("string")
        .alias("service_zone"),
    )
