"""The revenue stream on made-up deliveries: the way they are cut into files changes nothing."""

from datetime import datetime, timedelta

import pytest

from tests.builders import TRIP_DDL, trip
from tripsift.streaming import revenue

DAY = datetime(2024, 1, 7, 8)
CLOSES = datetime(2024, 2, 7)
LAST = timedelta(seconds=1)


def refund(**changes):
    return trip(fare_amount=-10.0, total_amount=-12.5, **changes)


DELIVERIES = [
    (DAY + timedelta(hours=1), trip()),
    (DAY + timedelta(hours=1), trip(VendorID=2)),
    (DAY + timedelta(hours=2), refund(VendorID=3)),  # Comes before its trip.
    (DAY + timedelta(days=2), trip()),  # The same trip again.
    (DAY + timedelta(days=3), trip(VendorID=3)),
    (DAY + timedelta(days=3), trip(VendorID=4, trip_distance=0.0)),
    (DAY + timedelta(days=3), refund(VendorID=5)),  # Of no trip.
    (CLOSES - LAST, trip(VendorID=6)),
    (CLOSES - LAST, refund()),
    (CLOSES, trip(VendorID=7)),
    (CLOSES, refund(VendorID=2)),
    (CLOSES + timedelta(days=9), trip(tpep_pickup_datetime=CLOSES, total_amount=20.0)),
    (CLOSES + timedelta(days=9), refund(VendorID=6)),
]


@pytest.mark.parametrize("cuts", [[], [3, 8, 9], list(range(1, 13))])
def test_revenue_closes(spark, scratch, cuts):
    folder, out = f"{scratch}/feed", f"{scratch}/out"
    names = []
    for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(DELIVERIES)])):
        rows = spark.createDataFrame([(at, *row) for at, row in DELIVERIES[a:b]], "delivered_at timestamp, " + TRIP_DDL)
        rows.coalesce(1).write.parquet(f"{folder}/part_{n}.parquet")
        names.append(f"part_{n}.parquet")
        if len(cuts) < 5 or n in (2, 12):
            revenue.run_revenue_stream(spark, folder, names, out)
    changes = spark.read.parquet(f"{out}/changes")
    got = revenue.revenue_by_date(changes, CLOSES + timedelta(days=9)).orderBy("pickup_date").collect()
    # Trips of vendors 1, 2, 3 and 6, of which 1 and 3 are refunded in time.
    assert [tuple(r) for r in got] == [("2024-01-07", True, 4, 2, 25.0), ("2024-02-07", False, 1, 0, 20.0)]
    assert spark.read.parquet(f"{out}/late").count() == 3


def test_a_closed_date_is_published_and_forgotten(spark, scratch):
    folder, out = f"{scratch}/feed", f"{scratch}/out"
    for n, rows in enumerate((DELIVERIES[:9], DELIVERIES[11:])):
        spark.createDataFrame([(at, *row) for at, row in rows], "delivered_at timestamp, " + TRIP_DDL).write.parquet(f"{folder}/{n}.parquet")
        revenue.run_revenue_stream(spark, folder, [f"{k}.parquet" for k in range(n + 1)], out)
    changes = spark.read.parquet(f"{out}/changes")
    closed = changes.where("closed").agg({"trip_count": "sum", "refunded_trips": "sum"}).first()
    assert sorted(closed) == [2, 4]
    assert changes.where("closed AND pickup_date = '2024-02-07'").count() == 0
