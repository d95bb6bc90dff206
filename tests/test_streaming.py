"""Streams give the batch answers whatever the split into micro-batches, and resume after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ridemart.plans.silver import SILVER_TRIPS_SQL, SILVER_WEATHER_SQL
from ridemart.sources.tables import read_table
from ridemart.streaming import rides, weather
from ridemart.streaming.common import parquet_table_stream
from tests.oracle import assert_same_rows

INPUTS = ["ride_loads", "weather_fetches", "holiday_loads"]


def land_in_parts(df, folder: str, name: str, part_col: str, parts: list, start: int = 0) -> None:
    """Write ``df`` as one Parquet file per value of ``part_col``, in the given order."""
    for i, value in enumerate(parts, start=start):
        df.where(F.col(part_col) == F.lit(value)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_{i:04d}")
        produced = [f for f in os.listdir(f"{folder}/_{i:04d}") if f.endswith(".parquet")]
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        os.rename(f"{folder}/_{i:04d}/{produced[0]}", f"{folder}/{name}.parquet/part-{i:04d}.parquet")


def test_ride_stream_equals_silver_across_restart(spark, sf_small, scratch):
    bronze = read_table(spark, sf_small, "ride_loads")
    # Loads land newest first, so older versions arrive after newer ones.
    loads = [r.load_id for r in bronze.groupBy("load_id").agg(F.max("_ingested_at").alias("t")).orderBy(F.desc("t")).collect()]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land_in_parts(bronze, landing, "ride_loads", "load_id", loads[:10])
    out = f"{scratch}/out"
    rides.ride_load_stream_upsert(spark, parquet_table_stream(spark, landing, "ride_loads", batch_bytes=150_000), out)
    land_in_parts(bronze, landing, "ride_loads", "load_id", loads[10:], start=10)
    result = rides.ride_load_stream_upsert(spark, parquet_table_stream(spark, landing, "ride_loads", batch_bytes=200_000), out)
    assert_same_rows(result, SILVER_TRIPS_SQL, sf_small, INPUTS)
    assert result.groupBy("ride_id").count().where("count > 1").count() == 0


def test_daily_and_hourly_streams_equal_batch_answers(spark, sf_small, scratch):
    source = parquet_table_stream(spark, sf_small, "ride_loads")
    kpis = rides.daily_kpis_stream(spark, source, f"{scratch}/kpis")
    assert_same_rows(kpis, rides.DAILY_KPIS_STREAM_SQL, sf_small, INPUTS)
    hourly = rides.station_hourly_departures_stream(spark, parquet_table_stream(spark, sf_small, "ride_loads"), f"{scratch}/h")
    assert_same_rows(hourly, rides.STATION_HOURLY_DEPARTURES_STREAM_SQL, sf_small, INPUTS)


def test_weather_stream_keeps_newest_response(spark, sf_small, scratch):
    fetches = read_table(spark, sf_small, "weather_fetches")
    ids = [r.fetch_id for r in fetches.orderBy(F.desc("fetched_at")).select("fetch_id").collect()]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Newest responses land first; older ones arrive later and must not win.
    chunks = [ids[i:i + 25] for i in range(0, len(ids), 25)]
    for i, chunk in enumerate(chunks):
        part = fetches.where(F.col("fetch_id").isin(chunk)).coalesce(1)
        part.write.mode("overwrite").parquet(f"{landing}/_{i}")
        produced = [f for f in os.listdir(f"{landing}/_{i}") if f.endswith(".parquet")]
        os.makedirs(f"{landing}/weather_fetches.parquet", exist_ok=True)
        os.rename(f"{landing}/_{i}/{produced[0]}", f"{landing}/weather_fetches.parquet/part-{i:04d}.parquet")
    result = weather.weather_fetch_stream(spark, parquet_table_stream(spark, landing, "weather_fetches", batch_bytes=1), f"{scratch}/w")
    assert_same_rows(result, SILVER_WEATHER_SQL, sf_small, INPUTS)
