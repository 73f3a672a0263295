"""Distinct routes of spans of dates against exact counts, on made-up trips."""

import random
from datetime import date, timedelta

from tripsift.plans.routes import RouteSketches

START = date(2024, 1, 1)
DDL = "pickup_date string, PULocationID bigint, DOLocationID bigint"


def made_up_trips(days: int, per_day: int) -> list[tuple[str, int, int]]:
    """No trips on the fourth day; later days serve more zones."""
    r = random.Random(7)
    return [
        (str(START + timedelta(days=d)), r.randrange(20 + 10 * d), r.randrange(60))
        for d in range(days) if d != 3 for _ in range(per_day)
    ]


def exact(rows, first, last):
    return len({(p, d) for day, p, d in rows if str(first) <= day <= str(last)})


def test_any_span_is_near_the_exact_count(spark, scratch):
    rows = made_up_trips(10, 1500)
    sketches = RouteSketches(spark, f"{scratch}/sketches")
    # The second delivery repeats a third of the first.
    sketches.add(spark.createDataFrame(rows[:9000], DDL))
    sketches.add(spark.createDataFrame(rows[6000:], DDL))
    every = [(START + timedelta(days=a), START + timedelta(days=z)) for a in range(10) for z in range(a, 12)]
    got = {(r.first_date, r.last_date): r.distinct_routes for r in sketches.distinct_routes(spark.createDataFrame(every, "first_date date, last_date date")).collect()}
    assert set(got) == set(every)
    for (first, last), routes in got.items():
        assert abs(routes - exact(rows, first, last)) <= 0.05 * exact(rows, first, last)


def test_trailing_spans_end_on_each_date_with_trips(spark, scratch):
    rows = made_up_trips(6, 300)
    sketches = RouteSketches(spark, f"{scratch}/sketches")
    sketches.add(spark.createDataFrame(rows, DDL))
    got = {(r.last_date, r.days): r for r in sketches.trailing((1, 3)).collect()}
    assert set(got) == {(day, n) for day, _, _ in rows for n in (1, 3)}
    for (last, days), r in got.items():
        first = str(date.fromisoformat(last) - timedelta(days=days - 1))
        assert r.first_date == first
        assert abs(r.distinct_routes - exact(rows, first, last)) <= 0.05 * exact(rows, first, last)


def test_nothing_stored_and_odd_spans(spark, scratch):
    sketches = RouteSketches(spark, f"{scratch}/sketches")
    assert sketches.trailing((7,)).collect() == []
    spans = spark.createDataFrame([(START, START), (START, None), (START, START - timedelta(days=1))], "first_date date, last_date date")
    assert [tuple(r) for r in sketches.distinct_routes(spans).collect()] == [(START, START, 0)]
    sketches.add(spark.createDataFrame([], DDL))
    assert sketches.trailing((7,)).collect() == []
