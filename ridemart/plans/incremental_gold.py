"""The ride fact kept current load by load, with surrogate keys that never change once given.

Two tables stay between runs: ``keys`` (dimension, value, id) and ``fact_bike_ride``, partitioned by
ride month.  A run takes the loads that came since the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.operators.cleaning import valid_rides
from ridemart.operators.incremental import each_new_batch, table_exists, upsert_partitions
from ridemart.plans import silver, star
from ridemart.plans.replay import PARTITION, TARGET_ORDER, load_runs, upsert_batch
from ridemart.plans.warehouse import state_folder
from ridemart.schemas import FACT_BIKE_RIDE, conform
from ridemart.sources.tables import HOLIDAY_LOADS, RIDE_LOADS, WEATHER_FETCHES, read_table

# Fact key, the dimension that numbers it, and the clean-ride column it stands for.
FACT_KEYS = [
    ("start_date_id", "date", "ride_date"),
    ("end_station_id", "station", "end_station_business_key"),
    ("user_type_id", "user_type", "user_type"),
    ("bike_type_id", "bike_type", "bike_type"),
]


def dimension_values(rides: DataFrame) -> DataFrame:
    """Distinct (load_id, dimension, value) of valid bronze rides; both ends count as stations."""

    def named(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), F.coalesce(value, F.lit("")).alias("value"))

    values = F.array(
        named("date", F.to_date("started_at").cast("string")),
        named("station", F.col("start_station_id")),
        named("station", F.col("end_station_id")),
        named("user_type", F.col("member_casual")),
        named("bike_type", F.col("bike_type")),
    )
    return valid_rides(rides).select("load_id", F.inline(values)).distinct()


def give_keys(spark: SparkSession, rides: DataFrame, path: str) -> DataFrame:
    """Number the values that have no id yet after the largest one, and return all keys.

    Values are numbered in order of the load that brought them, then of the value.  Only distinct
    values are put in order, never rides.
    """
    new = dimension_values(rides).join(load_runs(rides), "load_id").groupBy("dimension", "value").agg(F.min("run").alias("run"))
    last = F.lit(0)
    if table_exists(spark, path):
        known = spark.read.parquet(path)
        new = new.join(known, ["dimension", "value"], "left_anti")
        new = new.join(known.groupBy("dimension").agg(F.max("id").alias("last")), "dimension", "left")
        last = F.coalesce("last", F.lit(0))
    place = F.row_number().over(Window.partitionBy("dimension").orderBy("run", "value"))
    new.select("dimension", "value", (last + place).cast("bigint").alias("id")).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def refresh_fact(spark: SparkSession, rides: DataFrame, folder: str, batch: str) -> None:
    """Upsert the bronze rides of some loads into the fact; other ride months stay as they are."""
    keys = give_keys(spark, rides, f"{folder}/keys")
    fact = upsert_batch(rides)
    for key, dimension, column in FACT_KEYS:
        value = F.col("value").cast(dict(fact.dtypes)[column]).alias(column)
        fact = fact.join(keys.where(F.col("dimension") == dimension).select(value, F.col("id").alias(key)), column)
    upsert_partitions(spark, f"{folder}/fact_bike_ride", fact, ["ride_id"], PARTITION, TARGET_ORDER, stage_id=batch)


def gold_incremental_refresh(spark: SparkSession, ride_loads: DataFrame, weather_fetches: DataFrame, folder: str) -> DataFrame:
    """Bring the fact below ``folder`` up to date with all loads, and return it.

    Loads that came together are merged in one step, which gives what one step for each would.  A load
    is known by its id and number of rows, so one that has grown since is merged again.
    Weather keys are looked up on reading, as weather can arrive after its rides.
    """

    def work(loads: DataFrame, batch: str) -> None:
        ids = [r["load_id"] for r in loads.select("load_id").distinct().collect()]  # literals reach the scan
        refresh_fact(spark, ride_loads.where(F.col("load_id").isin(ids)), folder, batch)

    loads = ride_loads.groupBy("load_id").agg(F.count("*").alias("rows"))
    each_new_batch(spark, loads, f"{folder}/loads", work)
    weather = star.dim_weather(silver.silver_weather(weather_fetches)).select(F.col("date").alias("ride_date"), "weather_id")
    return conform(spark.read.parquet(f"{folder}/fact_bike_ride").join(weather, "ride_date", "left"), FACT_BIKE_RIDE)


def gold_incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ride fact with the loads that came since the last run."""
    folder = state_folder(spark, data_dir, "gold_incremental_refresh", [RIDE_LOADS, WEATHER_FETCHES, HOLIDAY_LOADS])
    return gold_incremental_refresh(
        spark, read_table(spark, data_dir, RIDE_LOADS), read_table(spark, data_dir, WEATHER_FETCHES), folder
    )
