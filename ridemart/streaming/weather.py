"""Streaming weather refresh: responses merged into the per-date weather table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.columns import yyyymm
from ridemart.operators.incremental import upsert_partitions
from ridemart.operators.relational import latest_per_key
from ridemart.plans.silver import silver_weather_from_days
from ridemart.plans.warehouse import state_folder
from ridemart.schemas import SILVER_WEATHER, names
from ridemart.sources.tables import WEATHER_FETCHES
from ridemart.sources.weather import unpack_weather
from ridemart.streaming.common import parquet_table_stream, run_until_caught_up

WEATHER_ORDER = ["_fetched_at", "_fetch_id"]


def weather_batch_rows(batch: DataFrame) -> DataFrame:
    """A micro-batch of responses as per-date rows carrying their response's version."""
    days = unpack_weather(batch).withColumn("_fetched_at", F.col("fetched_at")).withColumn("_fetch_id", F.col("fetch_id"))
    newest = latest_per_key(days, ["date"], WEATHER_ORDER)
    return silver_weather_from_days(newest, keep=WEATHER_ORDER).withColumn("weather_month", yyyymm("date"))


def weather_fetch_stream(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Merge streamed responses by date, newest response (fetched_at, then fetch_id) winning.

    An older response arriving after a newer one changes nothing.
    """
    state = f"{folder}/silver_weather"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = weather_batch_rows(batch)
        upsert_partitions(
            batch.sparkSession, state, rows, ["date"], "weather_month", WEATHER_ORDER,
            staging_root=f"{state}_staging", stage_id=str(batch_id),
        )

    run_until_caught_up(source.writeStream.foreachBatch(each_batch), f"{folder}/_checkpoint")
    return spark.read.parquet(state).select(*names(SILVER_WEATHER)).orderBy("date")


def weather_fetch_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed weather responses into the per-date weather table (resumes from its checkpoint)."""
    folder = state_folder(spark, data_dir, "weather_fetch_stream", [WEATHER_FETCHES])
    return weather_fetch_stream(spark, parquet_table_stream(spark, data_dir, WEATHER_FETCHES), folder)
