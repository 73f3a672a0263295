"""Refunds and charge differences on hand-written rows."""

import datetime as dt

from tripsift.plans.charges import charge_differences, refund_matching
from tripsift.schema import TRIP_COLUMNS

TIMES = (dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 9))
SCHEMA = ", ".join(f"{c} {t}" for c, t in TRIP_COLUMNS.items())


def trip(fare, total, vendor=1, passengers=1):
    return (vendor, *TIMES, passengers, 2.5, 10, 20, 1, fare, total)


def test_refunds_find_their_trip(spark):
    rows = [
        trip(10.0, 12.0), trip(-10.0, -12.0), trip(-10.0, -12.0),
        trip(-5.0, -6.0), trip(5.0, 6.5), trip(0.0, 3.0), trip(0.0, -3.0),
        trip(7.0, 8.0, vendor=2), trip(-7.0, -8.0, vendor=1), trip(-1.0, -1.0, passengers=None),
    ]
    found = refund_matching(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.fare_amount, r.total_amount): r.trip_found for r in found} == {
        (-10.0, -12.0): True, (-5.0, -6.0): False, (0.0, -3.0): True, (-7.0, -8.0): False,
    }
    assert len(found) == 4


def test_charge_differences(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (10.0, 0.5, 10.5), (10.0, None, 10.01), (10.0, nan, 10.01), (None, 1.0, 1.0), (10.0, 1.0, nan), (10.0, inf, 3.0),
        (0.1, 0.2, 0.3),
    ]
    table = spark.createDataFrame(rows, "fare_amount double, extra double, total_amount double")
    got = {(r.source_table, r.difference_cents, r.rows) for r in charge_differences({"t": table}).collect()}
    assert got == {("t", 0, 2), ("t", 1, 2), ("t", None, 3)}
