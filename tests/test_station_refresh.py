"""Stored station days and history after late, moved and corrected rides, against full runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridemart.plans import station_refresh
from ridemart.plans.replay import STATION_HISTORY_SQL, station_history
from ridemart.plans.silver import silver_trips
from ridemart.plans.star import DIM_STATION_SQL, dim_station, number_stations
from ridemart.sources.tables import read_table
from tests.oracle import assert_same_rows


def state(spark, rides, folder):
    days, history = station_refresh.refresh_stations(spark, rides, folder)
    trips = silver_trips(rides)
    assert sorted(number_stations(days.read()).collect()) == sorted(dim_station(trips).collect())
    assert sorted(history.read().select(station_refresh.VERSIONS).collect(), key=str) == sorted(station_history(trips).collect(), key=str)
    return days.entry, history.entry


def made_up_load(rides, load: int, **changes):
    """One ride again in a later load, with some columns changed."""
    ride = rides.where("start_station_id is not null").orderBy("ride_id").limit(1)
    stamp = F.expr("timestamp'2030-01-01 00:00:00'") + F.make_dt_interval(F.lit(load))
    return ride.withColumns({"load_id": F.lit(load).cast("bigint"), "_ingested_at": stamp, **changes})


def test_refreshes_equal_full_runs(spark, sf_small, scratch):
    rides = read_table(spark, sf_small, "ride_loads")
    valid = silver_trips(rides).select("ride_id")
    loads = [r[0] for r in rides.groupBy("load_id").agg(F.max("_ingested_at").alias("t")).orderBy("t", "load_id").collect()]
    state(spark, rides.where(F.col("load_id").isin(loads[: len(loads) // 2])), scratch)
    days, history = state(spark, rides, scratch)
    assert state(spark, rides, scratch) == (days, history)

    # A station gets another name on one day: one month and one bucket of stations are written.
    known = rides.join(valid, "ride_id", "left_semi")
    renamed = rides.unionByName(made_up_load(known, 9001, start_station_name=F.lit("Made-up name")))
    new_days, new_history = state(spark, renamed, scratch)
    changed = [m for m in new_days.months if new_days.months[m] != days.months.get(m)]
    assert len(changed) == 1
    assert len([b for b in new_history.months if new_history.months[b] != history.months.get(b)]) <= 1

    # The ride moves a year back, to a month before all others.
    back = F.expr("interval 1000 days")
    moved = renamed.unionByName(made_up_load(known, 9002, started_at=F.col("started_at") - back, ended_at=F.col("ended_at") - back))
    state(spark, moved, scratch)


def test_jobs_against_sql(spark, sf_small):
    tables = ["ride_loads", "weather_fetches", "holiday_loads"]
    assert_same_rows(station_refresh.station_dimension_refresh_job(spark, sf_small), DIM_STATION_SQL, sf_small, tables)
    assert_same_rows(station_refresh.station_history_refresh_job(spark, sf_small), STATION_HISTORY_SQL, sf_small, tables)
