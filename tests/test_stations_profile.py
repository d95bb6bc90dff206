"""Station pairs, stations as they were on the ride's day, and the gold column profile."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridemart.plans.profile import column_profile, gold_column_profile
from ridemart.plans.replay import station_history
from ridemart.plans.stations import STATION_PAIR_RIDES_SQL, ride_station_versions, station_pair_rides
from ridemart.plans.warehouse import warehouse_star
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def star(spark, sf_small):
    return warehouse_star(spark, sf_small)


def test_station_pairs(spark, star, sf_small):
    pairs = station_pair_rides(star)
    assert_same_rows(pairs, STATION_PAIR_RIDES_SQL, sf_small, ["ride_loads", "weather_fetches", "holiday_loads"])
    rows = {(r[0], r[1]): r for r in pairs.collect()}
    assert sum(r.rides for r in rows.values()) == star.silver_trips.count()
    for (start, end), r in rows.items():
        assert r.distance_km == 0 if start == end else (end, start) not in rows or rows[end, start].distance_km == r.distance_km


def test_rides_link_to_the_version_valid_that_day(star):
    linked = ride_station_versions(star.silver_trips)
    assert linked.count() == star.silver_trips.count()
    assert linked.where("start_station_business_key = end_station_business_key AND distance_km <> 0").isEmpty()
    history = station_history(star.silver_trips)
    for end in ("start", "end"):
        valid = (F.col("valid_from") <= F.col("ride_date")) & F.coalesce(F.col("valid_to") > F.col("ride_date"), F.lit(True))
        key = F.col(f"{end}_station_business_key") == F.col("station_business_key")
        right = linked.join(history, key & valid).where(F.col(f"{end}_version") == F.col("version"))
        assert right.where(F.col(f"{end}_station_name") == F.col("station_name")).count() == linked.count()


def test_profile_of_odd_values(spark):
    rows = [(1, math.nan, "a"), (1, math.nan, "a "), (None, 2.5, "A"), (3, None, ""), (3, -1.0, None)]
    table = spark.createDataFrame(rows, "n int, x double, s string")
    found = [tuple(r)[1:] for r in column_profile(table, "t").collect()]
    assert found == [("n", 5, 1, 2, 1.0, 3.0), ("x", 5, 1, 3, -1.0, 2.5), ("s", 5, 1, 4, None, None)]


def test_profile_covers_every_gold_column(star):
    rows = {(r.table_name, r.column_name): r for r in gold_column_profile(star).collect()}
    assert len(rows) == 39
    assert rows["fact_bike_ride", "ride_id"].distinct_count == star.fact_bike_ride.count()
