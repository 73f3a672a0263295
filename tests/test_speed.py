"""The guarded speed's exact rounding against Python's round, and the boundary cases."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripsift.functions.speed import fixed_to_speed, guarded_speed, guarded_speed_e4, native_speed
from tripsift.plans.benchmark import speed_sum_benchmark
from tripsift.plans.udf_speed import python_speed


def speeds(spark, pairs):
    df = spark.createDataFrame(pairs, "d double, t bigint")
    rows = df.select(
        "d", "t",
        guarded_speed(F.col("d"), F.col("t")).alias("g"),
        guarded_speed_e4(F.col("d"), F.col("t")).alias("e4"),
        native_speed(F.col("d"), F.col("t")).alias("n"),
    ).collect()
    return {(r.d, r.t): (r.g, r.e4, r.n) for r in rows}


def test_documented_cases(spark):
    cases = {
        (0.01, 128): 0.2812,  # Spark's round gives 0.2813 here
        (0.01, 640): 0.0563,  # rint-based rounding gives 0.0562
        (0.23, 640): 1.2937,  # bround gives 1.2938
        (2.5, 600): 15.0,
        (100.0, 3600): 100.0,
        (100.00004, 3600): None,
        (0.0001, 21600): 0.0,
        (199.99, 21600): 33.3317,
        (0.01, 1): 36.0,
        (0.0, 600): None,
        (1.0, 0): None,
        (-1.0, 60): None,
        (None, 60): None,
    }
    got = speeds(spark, list(cases))
    for pair, want in cases.items():
        assert got[pair][0] == want, (pair, got[pair], want)
        assert got[pair][0] == python_speed(*pair)
    assert got[(0.01, 128)][2] == 0.2813  # the unguarded built-in rounds the decimal text


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=1, max_value=19999).map(lambda c: c / 100.0),
            st.integers(min_value=1, max_value=21600),
        ),
        min_size=50,
        max_size=400,
    )
)
def test_matches_python_round(spark, pairs):
    got = speeds(spark, pairs)
    for d, t in pairs:
        want = python_speed(d, t)
        g, e4, _ = got[(d, t)]
        assert g == want, (d, t, g, want)
        if want is not None:
            assert e4 == round(want * 10000)


def test_exact_ties_round_to_even(spark):
    # v * 1e4 lands exactly on .5 for these binary fractions.
    pairs = [(0.00003125 * 3600 / 3600, 3600)]
    pairs += [(k * 0.00005 * (t / 3600.0), t) for k in range(1, 40, 2) for t in (3600, 7200)]
    got = speeds(spark, pairs)
    for d, t in pairs:
        assert got[(d, t)][0] == python_speed(d, t)


def test_fixed_point_round_trip(spark):
    df = spark.createDataFrame([(k,) for k in (0, 1, 5, 999999, 1000000, 123457)], "k bigint")
    rows = df.select("k", fixed_to_speed(F.col("k")).alias("v")).collect()
    for r in rows:
        assert r.v == r.k / 10000.0
        assert math.isclose(r.v * 10000, r.k)


def test_speed_sum_calls_user_code_once_a_row(spark):
    rows = [(2.0, 600), (2.0, 600), (30.0, 3600), (90.0, 600), (0.5, 60)]
    calls = spark.sparkContext.accumulator(0)

    def half_speed(distance, duration_sec):
        calls.add(1)
        return None if distance > 50 else distance / duration_sec * 1800

    sums = speed_sum_benchmark(spark.createDataFrame(rows, "trip_distance double, duration_sec bigint"), half_speed)
    assert calls.value == len(rows) == sums.trip_rows
    assert sums.guarded_sum == pytest.approx(6 + 6 + 15 + 15)
    assert sums.native_sum == pytest.approx(12 + 12 + 30 + 540 + 30)
