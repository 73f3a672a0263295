"""The cleaning plan: two broadcast joins, one shuffle, no Python, pushed-down filters."""

import io
from contextlib import redirect_stdout

from tripsift.plans.clean import clean_trips_from_folder


def physical_plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_plan_shape(spark, sf001):
    plan = physical_plan(clean_trips_from_folder(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert plan.count("hashpartitioning(") == 1  # the distinct is the only shuffle
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    assert "GreaterThan(trip_distance,0.0)" in plan
    # Only the ten used columns are read from the trip files.
    assert "tip_amount" not in plan and "store_and_fwd_flag" not in plan
