"""Where a deployment keeps its input tables.

A data folder holds one Parquet file (or folder) per table, named after the table:
``taxi_trips``, ``taxi_trips_legacy`` (the older export layout), ``taxi_zones``,
``resource_log`` and ``run_log``. Jobs take the folder as an argument.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("taxi_trips", "taxi_trips_legacy")
ZONES = "taxi_zones"
RESOURCE_LOG = "resource_log"
RUN_LOG = "run_log"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``data_dir`` (file ``name.parquet`` if it
    exists, else folder ``name``)."""
    base = data_dir.rstrip("/")
    file_path = f"{base}/{name}.parquet"
    return file_path if _exists(file_path) or not _exists(f"{base}/{name}") else f"{base}/{name}"


def _exists(path: str) -> bool:
    """Asks the path's own file system, through the running session if there is one."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return os.path.exists(path)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


@dataclass(frozen=True)
class TripInputs:
    """The trip tables (name -> Parquet file or folder) and the zone lookup of one run."""

    trips: dict[str, str]
    zones: str

    @classmethod
    def in_folder(cls, data_dir: str, tables: tuple[str, ...] = TRIP_TABLES) -> "TripInputs":
        return cls({t: table_path(data_dir, t) for t in tables}, table_path(data_dir, ZONES))

    def only(self, *names: str) -> "TripInputs":
        """The same inputs restricted to some trip tables."""
        return TripInputs({n: self.trips[n] for n in names}, self.zones)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
