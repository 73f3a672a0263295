"""The stored trip history against a replay of made-up deliveries, and the count forecast."""

import random
from datetime import datetime, timedelta

from tests.builders import TRIP_DDL, trip
from tripsift.plans import lateness
from tripsift.plans.history import TripHistory, first_deliveries

START = datetime(2024, 1, 30)
FEED_DDL = TRIP_DDL + ", delivered_at timestamp"


def made_up_feed(seed: int, n: int = 200):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        fields = {"VendorID": i % 60, "tpep_pickup_datetime": START + timedelta(days=i % 3)}
        if r.random() < 0.3:
            fields |= {"fare_amount": -10.0, "total_amount": -12.5}
        if r.random() < 0.1:
            fields["trip_distance"] = r.choice([None, 0.0, float("nan")])
        rows.append((*trip(**fields), START + timedelta(hours=r.randrange(99))))
    return sorted(rows, key=lambda x: x[-1])


def replay(rows, moment):
    """What is known at a moment, worked out from the rows delivered until then."""
    known = {}
    for *row, at in rows:
        if at <= moment and row[4] and row[4] == row[4]:
            pair = (*row[:8], abs(row[8]), abs(row[9]))
            known.setdefault(pair, set()).add("refunded" if row[9] < 0 else "charged")
    return {(*k, "refunded" if "refunded" in v else "charged") for k, v in known.items() if "charged" in v}


def test_any_past_moment_can_be_asked_for(spark, scratch):
    rows = made_up_feed(1)
    history = TripHistory(spark, f"{scratch}/facts")
    assert history.statuses().count() == 0
    for part in (rows[:70], rows[70:150], rows[150:]):
        history.add(spark.createDataFrame(part, FEED_DDL))
    for hours in (0, 20, 21, 50, 99):
        moment = START + timedelta(hours=hours)
        got = [tuple(r) for r in history.as_of(moment).collect()]
        assert len(got) == len(set(got)) and set(got) == replay(rows, moment)
    stored = history.facts().count()
    history.add(spark.createDataFrame(rows[70:150], FEED_DDL))
    history.add(spark.createDataFrame([], FEED_DDL))
    assert history.facts().count() == stored


def test_deliveries_out_of_order_give_the_same_history(spark, scratch):
    rows = made_up_feed(2)
    found = []
    for name, parts in (("a", (rows,)), ("b", (rows[100:], rows[:100]))):
        history = TripHistory(spark, f"{scratch}/{name}")
        for part in parts:
            history.add(spark.createDataFrame(part, FEED_DDL))
        found.append(sorted(map(str, history.statuses().collect())))
    assert found[0] == found[1]


def late_feed(spark, days: int, seen: datetime):
    """Forty trips a day, of which every fourth comes one to three days late."""
    rows = []
    for d in range(days):
        for i in range(40):
            at = START + timedelta(days=d, minutes=i)
            delivered = at + timedelta(days=1 + i % 3 if i % 4 == 0 else 0)
            if delivered < seen:
                rows.append((*trip(tpep_pickup_datetime=at), delivered))
    return first_deliveries(spark.createDataFrame(rows, FEED_DDL))


def test_late_trips_are_foreseen_from_what_was_delivered(spark):
    day = START + timedelta(days=20)
    whole, then = late_feed(spark, 40, datetime(2030, 1, 1)), late_feed(spark, 40, day)
    forecast = [lateness.final_counts(x, "2024-02-19", "2024-02-19").orderBy("pickup_date").collect() for x in (whole, then)]
    assert [(r.known_trips, r.predicted_trips) for r in forecast[0]] == [(r.known_trips, r.predicted_trips) for r in forecast[1]]
    assert [r.known_trips for r in forecast[0]] == [40, 40, 40, 40, 37, 34, 30]
    assert all(abs(r.predicted_trips - 40) < 1e-9 and r.final_trips == 40 for r in forecast[0])
