"""Checks on what trips were charged: refunds, and totals against their parts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsift.operators.cleaning import drop_null_nan
from tripsift.schema import CONFORMED

AMOUNTS = ("fare_amount", "total_amount")
PARTS = (
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "Airport_fee", "ehail_fee",
)


def refund_matching(trips: DataFrame) -> DataFrame:
    """Each distinct refund (a negative total) with ``trip_found``: is there a trip equal to it
    but for the opposite fare and total?"""
    distinct = drop_null_nan(trips.select(*CONFORMED)).distinct()
    reversed_ = distinct.where("total_amount > 0").select(
        *[(-F.col(c)).alias(c) if c in AMOUNTS else F.col(c) for c in CONFORMED], F.lit(True).alias("found")
    )
    refunds = distinct.where("total_amount < 0").join(reversed_, CONFORMED, "left")
    return refunds.select(*CONFORMED, F.coalesce("found", F.lit(False)).alias("trip_found"))


def refunds_as_trips(rows: DataFrame) -> DataFrame:
    """Add ``refund`` and turn each refund into the trip that it reverses."""
    # Adding zero makes -0.0 equal to 0.0.
    turned = {c: F.when(F.col("refund"), -F.col(c)).otherwise(F.col(c)) + F.lit(0.0) for c in AMOUNTS}
    return rows.withColumn("refund", F.col("total_amount") < 0).withColumns(turned)


def _cents(column: str) -> Column:
    return F.round(F.col(column) * 100).try_cast("bigint")


def _infinite(column: str) -> Column:
    return F.coalesce(F.abs(F.col(column)) == float("inf"), F.lit(False))


def charge_differences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table and difference, in cents, between the total and the sum of its parts.

    A missing part counts as zero. Without a fare or total, or with an infinite amount, the
    difference is null.
    """
    counted = []
    for name, table in tables.items():
        parts = [c for c in PARTS if c in table.columns]
        extras = F.lit(0).cast("bigint")
        for part in parts:
            extras = extras + F.when(F.isnan(F.col(part).cast("double")), F.lit(0)).otherwise(F.coalesce(_cents(part), F.lit(0)))
        unclear = reduce(lambda a, b: a | b, [_infinite(c) for c in (*AMOUNTS, *parts)])
        for amount in AMOUNTS:
            unclear = unclear | F.col(amount).isNull() | F.isnan(amount)
        difference = F.when(~unclear, _cents("total_amount") - _cents("fare_amount") - extras)
        counted.append(
            table.groupBy(difference.alias("difference_cents"))
            .agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("source_table"), "difference_cents", "rows")
        )
    return reduce(DataFrame.union, counted)
