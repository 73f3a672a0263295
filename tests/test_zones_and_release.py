"""Travel times, demand spans, keys and public groups against brute force on made-up rows."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tests.builders import BASE_PICKUP, TRIP_DDL, trip
from tripsift.plans import release, zone_demand


def test_fastest_chains_equal_dijkstra(spark):
    r = random.Random(1)
    rows = [(r.randrange(12), r.randrange(12), 60 * r.randint(1, 40)) for _ in range(600)] + [(20 + k, 21 + k, 100) for k in range(9) for _ in range(5)]
    got = {(x[0], x[1]): tuple(x[2:]) for x in zone_demand.travel_times(spark.createDataFrame(rows, "PULocationID bigint, DOLocationID bigint, duration_sec bigint")).collect()}
    times = defaultdict(list)
    for a, b, sec in rows:
        times[a, b].append(sec)
    links = {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in times.items() if len(v) >= 5 and k[0] != k[1]}
    expected = {}
    for start in {a for a, _ in links}:
        queue, done = [(0, 0, start)], {}
        while queue:
            sec, n, at = heapq.heappop(queue)
            if at not in done:
                done[at] = (sec, n)
                for (a, b), more in links.items():
                    if a == at:
                        heapq.heappush(queue, (sec + more, n + 1, b))
        expected |= {(start, z): (links.get((start, z)), *way) for z, way in done.items() if z != start}
    assert got == expected and got[20, 29] == (None, 900, 9)


def brute_spans(x, shortest):
    """Every split, dearest to compute: cost, number of spans, then starts."""
    n = len(x)
    v = max(sum((x[d] - x[d - 7]) ** 2 for d in range(7, n)) / (n - 7) / 2, 1)

    def cost(a, b):
        total = 30 * v
        for w in range(7):
            own = [x[d] for d in range(a, b) if d % 7 == w]
            total += sum((y - sum(own) / len(own)) ** 2 for y in own)
        return total

    options = []
    for k in range(n // shortest):
        for cut in combinations(range(1, n), k):
            edges = [0, *cut, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                options.append((round(sum(cost(a, b) for a, b in zip(edges, edges[1:])), 6), k + 1, edges[:-1]))
    return min(options)[2]


def test_spans_equal_all_splits():
    r = random.Random(2)
    assert zone_demand.best_spans([0] * 40) == [0]
    for k in range(12):
        level = r.choice([3, 30])
        x = [r.randint(0, 5) + 4 * (d % 7) + (level if d >= 17 + k else 0) - (level if d >= 34 else 0) * (k % 2) for d in range(50)]
        assert zone_demand.best_spans(x) == brute_spans(x, 14)


def test_a_planted_change_is_found(spark):
    days = [f"2024-{m:02d}-{d:02d}" for m, last in ((1, 31), (2, 29), (3, 31)) for d in range(1, last + 1)]
    rows = [(zone, day) for i, day in enumerate(days) for zone, n in ((1, 20 if i < 40 else 60), (2, 5 + i % 7)) for _ in range(n)]
    trips = spark.createDataFrame(rows + [(3, "2023-12-31"), (4, "2024-01-01")], "PULocationID bigint, pickup_date string")
    got = sorted(tuple(r) for r in zone_demand.demand_shifts(trips, "2024-01-01", "2024-04-01").collect())
    assert got[:3] == [(1, days[0], days[39], 20.0), (1, days[40], days[-1], 60.0), (2, days[0], days[-1], 8.0)]
    assert got[3:] == [(4, days[0], days[-1], 1 / 91)]


def test_minimal_keys(spark):
    r = random.Random(3)
    for sizes in ((4, 4, 4, 30), (50, 50, 2, 2), (2, 2, 2, 2), (400, 400, 3, 1)):
        rows = list({tuple(r.randrange(n) for n in sizes) for _ in range(40)})
        unique = [set(c) for k in range(1, 5) for c in combinations(range(4), k) if len({tuple(x[i] for i in c) for x in rows}) == len(rows)]
        expected = {frozenset("abcd"[i] for i in u) for u in unique if not any(v < u for v in unique)}
        assert set(release.minimal_keys(spark.createDataFrame(rows, "a int, b int, c int, d int"))) == expected


def test_minimal_keys_with_spread_columns(spark, monkeypatch):
    """Found in groups of few rows, with both zeros alike; the spread columns may or may not be needed."""
    monkeypatch.setattr(release, "GROUP_ROWS", 20)
    r = random.Random(5)
    for sizes in ((30, 30, 3, 3), (9, 9, 4, 4), (40, 8, 60, 60), (300, 300, 2, 2)):
        rows = list({tuple(r.randrange(n) for n in sizes) for _ in range(90)})
        unique = [set(c) for k in range(1, 5) for c in combinations(range(4), k) if len({tuple(x[i] for i in c) for x in rows}) == len(rows)]
        expected = {frozenset("abcd"[i] for i in u) for u in unique if not any(v < u for v in unique)}
        df = spark.createDataFrame([(a, b, c, -0.0 if d == 0 and a % 2 else float(d)) for a, b, c, d in rows], "a long, b long, c int, d double")
        df = df.withColumn("a", F.timestamp_seconds("a"))
        monkeypatch.setattr(release, "DOUBLE_COLUMNS", ["d"])
        assert set(release.minimal_keys(df, ["a", "b"])) == expected


def test_keys_of_trips_take_one_shuffle_for_all_sets(spark, scratch, monkeypatch):
    """Two trips at one time, and the same trip at two times: sets without a time are ruled out at once."""
    tried = []
    monkeypatch.setattr(release, "_differences", lambda rows, sets, *share, real=release._differences: tried.append(len(sets)) or real(rows, sets, *share))
    later = trip(tpep_pickup_datetime=BASE_PICKUP + timedelta(hours=5))
    trips = spark.createDataFrame([trip(), trip(trip_distance=3.0), later], TRIP_DDL)
    got = release.trip_key_columns(trips, f"{scratch}/trips").collect()
    assert sorted(map(tuple, got)) == [("tpep_dropoff_datetime,trip_distance", 2), ("tpep_pickup_datetime,trip_distance", 2)]
    assert set(tried) == {1}


def test_public_groups(spark):
    r = random.Random(4)
    schema = "PULocationID bigint, DOLocationID bigint, pickup_date string, pickup_hour bigint, trip_distance double, duration_sec bigint"
    rows = [(r.choice([1, 1, 2, 3]), r.choice([1, 1, 2]), r.choice(["d1", "d1", "d2"]), r.choice([7, 7, 8]), 1.5, 90) for _ in range(150)]
    rows += [(9, 9, "d3", 1, 1.0, 60)] * 9 + [(9, 9, "d4", 1, 1.0, 60), (9, 9, "d4", 2, 3.0, 80)] * 5
    groups, withheld = release.public_groups(spark.createDataFrame(rows, schema))
    left, expected = list(rows), {}
    for level, keep in enumerate(((0, 1, 2, 3), (0, 1, 2), (0, 2), (2,)), 1):
        key = lambda x: tuple(x[i] if i in keep else None for i in range(4))
        count = Counter(map(key, left))
        expected |= {(level, *k): n for k, n in count.items() if n >= 10}
        left = [x for x in left if count[key(x)] < 10]
    got = groups.collect()
    assert {tuple(g[:5]): g.trip_count for g in got} == expected and len(got) == len(expected)
    assert [g[6:] for g in got if g.pickup_date == "d4"] == [(2.0, 70.0)]
    assert withheld.first()[0] == len(left) >= 9
