"""Incremental jobs go on from where they were when more data lands."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridemart.plans import incremental_gold
from ridemart.plans.replay import stable_dimension_ids
from ridemart.plans.silver import silver_trips
from ridemart.plans.star import STAR_CTE
from ridemart.plans.warehouse import state_folder
from ridemart.sources.tables import read_table
from ridemart.streaming import files, rides, weather
from tests.oracle import duckdb_rows, normalized


def land(table, folder: str, name: str, part: int) -> None:
    """Add the rows of ``table`` as a new file of the input table ``name``."""
    table.coalesce(1).write.parquet(f"{folder}/_{name}-{part}")
    made = next(f for f in os.listdir(f"{folder}/_{name}-{part}") if f.endswith(".parquet"))
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    os.rename(f"{folder}/_{name}-{part}/{made}", f"{folder}/{name}.parquet/part-{part}.parquet")


def in_parts(table, order: str, key: str) -> list:
    """The older and the newer half of a table, by the order in which its keys came."""
    keys = [r[0] for r in table.groupBy(key).agg(F.max(order).alias("t")).orderBy("t", key).collect()]
    half = keys[: len(keys) // 2]
    return [table.where(F.col(key).isin(half)), table.where(~F.col(key).isin(half))]


def batches(folder: str) -> int:
    return len([f for f in os.listdir(f"{folder.removeprefix('file:')}/_checkpoint/commits") if f.isdigit()])


@pytest.mark.parametrize(
    "job, table, order, key",
    [
        (rides.ride_load_stream_upsert_job, "ride_loads", "_ingested_at", "load_id"),
        (rides.daily_kpis_stream_job, "ride_loads", "_ingested_at", "load_id"),
        (rides.station_hourly_departures_stream_job, "ride_loads", "_ingested_at", "load_id"),
        (weather.weather_fetch_stream_job, "weather_fetches", "fetched_at", "fetch_id"),
        (files.ride_file_stream_ingest_job, "ride_files", "landed_at", "path"),
    ],
)
def test_streams_take_only_new_files(spark, sf_small, scratch, job, table, order, key):
    whole = read_table(spark, sf_small, table)
    name = job.__name__.removesuffix("_job")
    for i, part in enumerate(in_parts(whole, order, key)):
        land(part, scratch, table, i)
        result = job(spark, scratch)
        assert batches(state_folder(spark, scratch, name, [table])) == i + 1
    land(whole, f"{scratch}/whole", table, 0)
    columns = [c for c in result.columns if c != "_ingested_at"]
    assert normalized(result.select(*columns).collect()) == normalized(job(spark, f"{scratch}/whole").select(*columns).collect())


def test_gold_refresh_takes_late_rows_of_a_known_load(spark, sf_small, scratch):
    bronze = read_table(spark, sf_small, "ride_loads")
    fetches = read_table(spark, sf_small, "weather_fetches")
    early = bronze.where(F.crc32(F.coalesce("ride_id", F.lit("")).cast("binary")) % 2 == 0)  # half of every load
    first = incremental_gold.gold_incremental_refresh(spark, early, fetches, f"{scratch}/g").count()
    both = incremental_gold.gold_incremental_refresh(spark, bronze, fetches, f"{scratch}/g").count()
    assert 0 < first < both == silver_trips(bronze).count()


def test_removed_files_leave_the_state(spark, scratch):
    land(spark.range(5), scratch, "t", 0)
    land(spark.range(9), scratch, "t", 1)
    first = state_folder(spark, scratch, "job", ["t"])
    os.rename(f"{scratch}/t.parquet/part-0.parquet", f"{scratch}/moved-away")
    assert state_folder(spark, scratch, "job", ["t"]) == first


def test_changed_files_start_afresh(spark, scratch):
    land(spark.range(5), scratch, "t", 0)
    first = state_folder(spark, scratch, "job", ["t"])
    land(spark.range(9), scratch, "t", 1)
    assert state_folder(spark, scratch, "job", ["t"]) == first
    assert state_folder(spark, scratch, "job", ["t"]) == first
    land(spark.range(7), scratch, "t", 1.5)
    os.replace(f"{scratch}/t.parquet/part-1.5.parquet", f"{scratch}/t.parquet/part-1.parquet")
    assert state_folder(spark, scratch, "job", ["t"]) != first


def test_gold_refresh_keeps_ids(spark, sf_small, scratch):
    bronze = read_table(spark, sf_small, "ride_loads")
    fetches = read_table(spark, sf_small, "weather_fetches")
    earlier = {}
    for part in (in_parts(bronze, "_ingested_at", "load_id")[0], bronze, bronze):
        fact = incremental_gold.gold_incremental_refresh(spark, part, fetches, f"{scratch}/g")
        keys = {(r.dimension, r.value): r.id for r in spark.read.parquet(f"{scratch}/g/keys").collect()}
        assert earlier.items() <= keys.items()
        earlier = keys
    assert fact.columns == ["ride_id", "start_date_id", "end_station_id", "user_type_id", "bike_type_id", "weather_id",
                            "trip_minutes", "started_at", "ended_at"]
    stations = {r.station_business_key: r.station_id for r in stable_dimension_ids(bronze).collect()}
    assert stations == {value: i for (dimension, value), i in keys.items() if dimension == "station"}
    value = {(dimension, i): value for (dimension, value), i in keys.items()}
    found = [
        (r.ride_id, value["date", r.start_date_id], value["station", r.end_station_id], value["user_type", r.user_type_id],
         value["bike_type", r.bike_type_id], r.weather_id, r.trip_minutes, r.started_at, r.ended_at)
        for r in fact.collect()
    ]
    sql = f"""WITH {STAR_CTE} SELECT f.ride_id, CAST(t.ride_date AS VARCHAR), t.end_station_business_key, t.user_type, t.bike_type,
        f.weather_id, f.trip_minutes, f.started_at, f.ended_at FROM fact_bike_ride f JOIN silver_trips t USING (ride_id)"""
    assert normalized(found) == normalized(duckdb_rows(sql, sf_small, ["ride_loads", "weather_fetches", "holiday_loads"])[1])
