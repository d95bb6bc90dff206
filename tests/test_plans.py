"""Physical plans: dimensions broadcast, filters and column pruning reach the scan, newest-version
picks limit map-side, no Python in the warehouse, and ride-grain data never meets one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from ridemart.plans import analytics
from ridemart.plans.silver import silver_trips
from ridemart.plans.star import fact_bike_ride
from ridemart.plans.warehouse import warehouse_star
from ridemart.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def explain_text(df, mode: str = "formatted") -> str:
    """What ``df.explain(mode)`` prints (after the plan has run, the final adaptive plan)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan_text(df) -> str:
    """The executed physical plan; for an adaptive plan, only its final form."""
    return explain_text(df, "simple").split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def star(spark, sf_small):
    return warehouse_star(spark, sf_small)


def test_clean_rides_limit_before_the_shuffle_and_push_filters(spark, sf_small):
    df = silver_trips(read_table(spark, sf_small, "ride_loads"))
    df.collect()
    plan = plan_text(df)
    formatted = explain_text(df)
    assert formatted.count("WindowGroupLimit") >= 2, "partial and final group limits expected"
    assert "PushedFilters: [IsNotNull(ride_id)" in formatted
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_joins_are_broadcast_and_stay_distributed(star):
    fact = fact_bike_ride(
        star.silver_trips, star.dim_time, star.dim_station, star.dim_user_type, star.dim_bike_type, star.dim_weather
    )
    fact.collect()
    plan = plan_text(fact)
    assert plan.count("BroadcastHashJoin") == 5
    assert "SortMergeJoin" not in plan
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_questions_prune_columns_and_aggregate_partially(star):
    df = analytics.distance_by_weather(star)
    df.collect()
    formatted = explain_text(df)
    assert "ReadSchema: struct<end_station_id:bigint,weather_id:bigint>" in formatted
    assert formatted.count("HashAggregate") >= 2
    assert "SortMergeJoin" not in formatted
