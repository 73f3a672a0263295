"""Readers and writers: trip files with drifting types, the zone lookup, resource and run
logs, and Parquet outputs that replace a previous run's."""

from tripsift.sources.trips import (
    conform_trips,
    list_parquet_files,
    read_trip_files,
    read_trip_folder,
    read_trip_tables,
    trip_file_groups,
)
from tripsift.sources.zones import read_zone_lookup
from tripsift.sources.logs import read_resource_log_files, read_run_log_csv

__all__ = [
    "conform_trips", "list_parquet_files", "read_trip_files", "read_trip_folder",
    "read_trip_tables", "trip_file_groups", "read_zone_lookup", "read_resource_log_files",
    "read_run_log_csv",
]
