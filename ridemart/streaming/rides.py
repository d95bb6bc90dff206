"""Streaming clean rides and the indicators derived from them.

Each micro-batch of bronze ride rows is merged into a month-partitioned clean-ride state by
ride id, keeping the greater version whatever order rows arrive in (late rides are accepted,
corrections replace older versions, a newer invalid version never removes a valid one).  Derived
tables are then recomputed for the months the merge touched only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.incremental import table_exists, upsert_partitions
from ridemart.plans.analytics import member_counts, member_share
from ridemart.plans.replay import PARTITION, SILVER_COLUMNS, TARGET_ORDER, upsert_batch
from ridemart.plans.star import star_sql
from ridemart.plans.warehouse import state_folder
from ridemart.sources.sinks import clear_partition, overwrite_partitions
from ridemart.sources.tables import RIDE_LOADS
from ridemart.streaming.common import parquet_table_stream, run_until_caught_up


def merge_ride_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> list:
    """Merge one micro-batch of bronze rows into the clean-ride state; return touched months."""
    rows = upsert_batch(batch)
    return upsert_partitions(
        spark, state, rows, ["ride_id"], PARTITION, TARGET_ORDER, staging_root=f"{state}_staging", stage_id=str(batch_id)
    )


def refresh_months(spark: SparkSession, state: str, months: list, derive: Callable[[DataFrame], DataFrame], out: str) -> None:
    """Recompute a month-partitioned derived table for ``months`` from the clean-ride state."""
    if not months:
        return
    rides = spark.read.parquet(state).where(F.col(PARTITION).isin(months))
    derived = derive(rides.select(*SILVER_COLUMNS, PARTITION))
    seen = Observation()
    overwrite_partitions(derived.observe(seen, F.collect_set(PARTITION).alias("months")), out, PARTITION)
    written = set(seen.get["months"])
    if table_exists(spark, out):
        schema = spark.read.parquet(out).drop(PARTITION).schema
        for m in months:
            if m not in written:
                clear_partition(spark, out, PARTITION, m, schema)


def stream_clean_rides(
    spark: SparkSession,
    source: DataFrame,
    folder: str,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> str:
    """Run the clean-ride stream over ``source`` until caught up; returns the state path.

    ``derived`` maps output names to month-level derivations refreshed after every batch.
    """
    state = f"{folder}/silver_trips"
    derived = derived or {}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        months = merge_ride_batch(batch.sparkSession, batch, batch_id, state)
        for name, derive in derived.items():
            refresh_months(batch.sparkSession, state, months, derive, f"{folder}/{name}")

    run_until_caught_up(source.writeStream.foreachBatch(each_batch), f"{folder}/_checkpoint")
    return state


def ride_load_stream_upsert(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Streaming clean-ride table; returns it after all available bronze rows are merged."""
    state = stream_clean_rides(spark, source, folder)
    return spark.read.parquet(state).select(*SILVER_COLUMNS)


def ride_load_stream_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze ride table into the clean-ride table (resumes from its checkpoint)."""
    folder = state_folder(spark, data_dir, "ride_load_stream_upsert", [RIDE_LOADS])
    return ride_load_stream_upsert(spark, parquet_table_stream(spark, data_dir, RIDE_LOADS), folder)


def daily_indicators(rides: DataFrame) -> DataFrame:
    """Per ride date: total, member and casual rides, member share and mean whole minutes."""
    return (
        rides.groupBy(PARTITION, "ride_date")
        .agg(*member_counts(), F.avg("trip_minutes").alias("avg_trip_minutes"))
        .select(
            PARTITION,
            "ride_date",
            "total_rides",
            "member_rides",
            "casual_rides",
            member_share("member_rides", "casual_rides").alias("member_ratio"),
            "avg_trip_minutes",
        )
    )


DAILY_KPI_COLUMNS = ["ride_date", "total_rides", "member_rides", "casual_rides", "member_ratio", "avg_trip_minutes"]


def daily_kpis_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Daily ride indicators kept current as bronze rows stream in."""
    stream_clean_rides(spark, source, folder, {"daily_kpis": daily_indicators})
    return spark.read.parquet(f"{folder}/daily_kpis").select(*DAILY_KPI_COLUMNS).orderBy("ride_date")


def daily_kpis_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rides into daily indicators (resumes from its checkpoint)."""
    folder = state_folder(spark, data_dir, "daily_kpis_stream", [RIDE_LOADS])
    return daily_kpis_stream(spark, parquet_table_stream(spark, data_dir, RIDE_LOADS), folder)


DAILY_KPIS_STREAM_SQL = star_sql(
    "SELECT ride_date, count(*) AS total_rides, count(*) FILTER (WHERE user_type = 'member') AS member_rides, "
    "count(*) FILTER (WHERE user_type = 'casual') AS casual_rides, "
    "CAST(member_rides AS DOUBLE) / nullif(member_rides + casual_rides, 0) AS member_ratio, "
    "avg(trip_minutes) AS avg_trip_minutes FROM silver_trips GROUP BY ride_date ORDER BY 1"
)


def hourly_departures(rides: DataFrame) -> DataFrame:
    """Departures per start station and one-hour window of wall-clock start time."""
    return rides.groupBy(
        PARTITION,
        F.col("start_station_business_key").alias("station_business_key"),
        F.date_trunc("hour", "started_at").alias("window_start"),
    ).agg(F.count("*").alias("departures"))


def station_hourly_departures_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Hourly departures per start station, kept current as bronze rows stream in."""
    stream_clean_rides(spark, source, folder, {"hourly_departures": hourly_departures})
    return (
        spark.read.parquet(f"{folder}/hourly_departures")
        .select("station_business_key", "window_start", "departures")
        .orderBy("station_business_key", "window_start")
    )


def station_hourly_departures_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rides into hourly station departures (resumes from its checkpoint)."""
    folder = state_folder(spark, data_dir, "station_hourly_departures_stream", [RIDE_LOADS])
    return station_hourly_departures_stream(spark, parquet_table_stream(spark, data_dir, RIDE_LOADS), folder)


STATION_HOURLY_DEPARTURES_STREAM_SQL = star_sql(
    "SELECT start_station_business_key AS station_business_key, date_trunc('hour', started_at) AS window_start, "
    "count(*) AS departures FROM silver_trips GROUP BY ALL ORDER BY 1, 2"
)
