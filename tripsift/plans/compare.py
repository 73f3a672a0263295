"""Deciding whether two runs of the cleaning job produced the same output.

The trips tables are compared by fingerprint (row count and an order-independent 64-bit
hash sum; a false match needs a hash collision) so that neither table is shuffled or moved.
The hourly tables are small and are compared exactly, including column names and types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripsift.operators.reconcile import fingerprint, tables_equal
from tripsift.schema import HOURLY_FOLDER, TRIPS_FOLDER

IDENTICAL, DIFFERENT = "IDENTICAL", "DIFFERENT"


class RunsDiffer(AssertionError):
    """Raised by :meth:`RunComparison.check` when two runs differ."""


@dataclass(frozen=True)
class RunComparison:
    rows_a: int
    rows_b: int
    hash_a: str
    hash_b: str
    trips_match: bool
    hourly_match: bool

    @property
    def verdict(self) -> str:
        ok = self.rows_a == self.rows_b and self.trips_match and self.hourly_match
        return IDENTICAL if ok else DIFFERENT

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_a, self.rows_b, self.trips_match, self.hourly_match, self.verdict)],
            "rows_a bigint, rows_b bigint, trips_match boolean, hourly_match boolean, verdict string",
        )

    def check(self) -> "RunComparison":
        """Return self when IDENTICAL; raise :class:`RunsDiffer` otherwise."""
        if self.verdict != IDENTICAL:
            raise RunsDiffer(
                f"runs differ: rows {self.rows_a} vs {self.rows_b}, hash {self.hash_a} vs "
                f"{self.hash_b}, hourly tables {'equal' if self.hourly_match else 'differ'}"
            )
        return self


def compare_tables(
    trips_a: DataFrame, trips_b: DataFrame, hourly_a: DataFrame, hourly_b: DataFrame
) -> RunComparison:
    fa, fb = fingerprint(trips_a).first(), fingerprint(trips_b).first()
    same_columns = sorted(trips_a.dtypes) == sorted(trips_b.dtypes)
    hourly = tables_equal(hourly_a, hourly_b).first()
    return RunComparison(
        rows_a=fa["rows"],
        rows_b=fb["rows"],
        hash_a=fa["hash"],
        hash_b=fb["hash"],
        trips_match=bool(same_columns and fa["rows"] == fb["rows"] and fa["hash"] == fb["hash"]),
        hourly_match=bool(hourly["equal"]),
    )


def compare_runs(spark: SparkSession, root_a: str, root_b: str) -> RunComparison:
    """Compare the trips and hourly folders under two output roots."""
    def read(root: str, sub: str) -> DataFrame:
        return spark.read.parquet(f"{root.rstrip('/')}/{sub}")

    return compare_tables(
        read(root_a, TRIPS_FOLDER), read(root_b, TRIPS_FOLDER),
        read(root_a, HOURLY_FOLDER), read(root_b, HOURLY_FOLDER),
    )
