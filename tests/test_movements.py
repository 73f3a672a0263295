"""Movements of cabs against brute force, on made-up trips with ties, gaps and midnights."""

import random
from datetime import datetime, timedelta

from tests.builders import TRIP_DDL, trip
from tripsift.plans import movements

MICRO = timedelta(microseconds=1)
START = datetime(2024, 1, 6, 21)


def made_up_trips(seed: int, n: int = 300):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        # Few distinct moments, so that many are shared; a quiet day lies between two busy ones.
        at = START + timedelta(minutes=5 * r.randrange(90), days=2 * r.randrange(2)) + MICRO * r.choice([0, 0, 1])
        zones = {"PULocationID": r.choice([1, 1, 1, 2, 999]), "DOLocationID": r.choice([1, 2, 3, 999])}
        rows.append(trip(tpep_pickup_datetime=at, seconds=300 * r.randint(1, 20), trip_distance=1 + i / 1000, **zones))
    return rows


def test_next_pickup(spark):
    rows = made_up_trips(1)
    got = movements.next_pickups(spark.createDataFrame(rows, TRIP_DDL).repartition(4)).collect()
    assert len(got) == len(rows)
    later = 0
    for g in got:
        after = [x[1] for x in rows if x[5] == g.DOLocationID and x[1] >= g.tpep_dropoff_datetime]
        assert g.next_pickup_datetime == min(after, default=None)
        if after:
            wait = g.next_pickup_datetime.replace(microsecond=0) - g.tpep_dropoff_datetime.replace(microsecond=0)
            assert g.wait_sec == wait.total_seconds()
            later += wait > timedelta(hours=2)
        else:
            assert g.wait_sec is None
    assert later and any(g.DOLocationID == 3 for g in got)


def test_fleet_in_use(spark):
    midnight = datetime(2024, 1, 12)
    rows = made_up_trips(2) + [
        trip(tpep_pickup_datetime=midnight - timedelta(minutes=30), tpep_dropoff_datetime=midnight),
        trip(tpep_pickup_datetime=datetime(2024, 1, 14, 23), tpep_dropoff_datetime=datetime(2024, 1, 15, 1)),
    ]
    got = {r.date: (r.peak_trips, r.peak_start, round(r.mean_trips, 9)) for r in movements.fleet_in_use(spark.createDataFrame(rows, TRIP_DDL)).collect()}
    expected = {}
    for k in range(12):
        day = datetime(2024, 1, 5) + timedelta(days=k)
        end = day + timedelta(days=1)
        own = [(x[1], x[2]) for x in rows if x[1] < end and x[2] > day]
        if own:
            moments = sorted({day, *(a for a, _ in own if a >= day)})
            under_way = {m: sum(a <= m < b for a, b in own) for m in moments}
            peak = max(under_way.values())
            mean = sum((min(b, end) - max(a, day)) / timedelta(days=1) for a, b in own)
            expected[day.strftime("%Y-%m-%d")] = (peak, min(m for m in moments if under_way[m] == peak), round(mean, 9))
    assert got == expected
    assert "2024-01-12" not in got and got["2024-01-15"][:2] == (1, datetime(2024, 1, 15))


def test_busy_spells(spark):
    ten = timedelta(minutes=10)
    rows = made_up_trips(3) + [trip(tpep_pickup_datetime=START + d, PULocationID=7) for d in (0 * ten, ten, 2 * ten, 2 * ten, 3 * ten + MICRO)]
    expected = []
    for zone in {x[5] for x in rows}:
        spells = []
        for at in sorted(x[1] for x in rows if x[5] == zone):
            if spells and at - spells[-1][-1] <= ten:
                spells[-1].append(at)
            else:
                spells.append([at])
        expected += [(zone, s[0], s[-1], len(s)) for s in spells]
    got = [tuple(r) for r in movements.busy_spells(spark.createDataFrame(rows, TRIP_DDL)).collect()]
    assert sorted(got) == sorted(expected)
    assert (7, START, START + 2 * ten, 4) in got
