"""Station rebalancing needs: a hand-made day and agreement with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from ridemart.plans import analytics
from ridemart.plans.warehouse import warehouse_star
from tests.oracle import assert_same_rows


def test_hand_made_day(spark):
    def at(hh, mm):
        return dt.datetime(2025, 5, 5, hh, mm)

    # Made-up rides for the test: three departures and one arrival at K, one departure at J.
    rides = [("R1", at(8, 0), at(8, 15), "K", "M"), ("R2", at(8, 10), at(8, 20), "K", "M"),
             ("R3", at(8, 20), at(8, 30), "J", "K"), ("R4", at(9, 0), at(9, 10), "K", "M")]
    trips = spark.createDataFrame(
        [(r, s, e, a, b, s.date()) for r, s, e, a, b in rides],
        "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_business_key string, "
        "end_station_business_key string, ride_date date",
    )
    rows = {r.station_business_key: r for r in analytics.station_rebalancing_needs(SimpleNamespace(silver_trips=trips)).collect()}
    assert (rows["K"].departures, rows["K"].arrivals, rows["K"].bikes_needed, rows["K"].docks_needed) == (3, 1, 2, 0)
    assert (rows["J"].bikes_needed, rows["J"].docks_needed) == (1, 0)
    assert (rows["M"].arrivals, rows["M"].bikes_needed, rows["M"].docks_needed, rows["M"].net_flow) == (3, 0, 3, 3)


def test_matches_statement(spark, sf_medium):
    star = warehouse_star(spark, sf_medium)
    assert_same_rows(
        analytics.station_rebalancing_needs(star), analytics.STATION_REBALANCING_NEEDS_SQL, sf_medium,
        ["ride_loads", "weather_fetches", "holiday_loads"],
    )
