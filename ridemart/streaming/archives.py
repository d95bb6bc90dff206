"""Monthly ride ZIPs straight to a clean ride table, upserted by ride id as archives land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.columns import yyyymm
from ridemart.operators.cleaning import valid_rides
from ridemart.operators.incremental import upsert_partitions
from ridemart.operators.relational import latest_per_key
from ridemart.plans.replay import PARTITION, SILVER_COLUMNS
from ridemart.plans.silver import shape_trips
from ridemart.plans.warehouse import state_folder
from ridemart.sources.ride_csv import read_zip_rides
from ridemart.sources.tables import RIDE_ARCHIVES
from ridemart.streaming.common import parquet_table_stream, run_until_caught_up

# Columns that only newer files carry.
NEW_COLUMNS = ["rental_channel"]
# Fields as they were in the file, which the clean layout fills in; kept to compare versions.
RAW = {"landed_at": "_landed_at", "end_station_id": "_end_station_id", "start_station_id": "_start_station_id"}
# The newest landed record of a ride wins; what follows the new columns only settles full ties.
TIEBREAK = ["started_at", "end_station_name", "start_station_name", "end_lat", "end_lng", "start_lat", "start_lng"]
VERSION_ORDER = ["_landed_at", "ended_at", "_end_station_id", "_start_station_id", *NEW_COLUMNS, *TIEBREAK, "user_type", "bike_type"]


def zip_rides(archives: DataFrame) -> DataFrame:
    """The valid rides of ZIP archives as rows of the clean table, newest record of each ride."""
    rides = valid_rides(read_zip_rides(archives, NEW_COLUMNS))
    rides = rides.select("*", *[F.col(name).alias(kept) for name, kept in RAW.items()])
    shaped = shape_trips(rides, keep=[*RAW.values(), *NEW_COLUMNS]).withColumn(PARTITION, yyyymm("ride_date"))
    return latest_per_key(shaped, ["ride_id"], VERSION_ORDER)


def ride_zip_upsert(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Merge streamed archives into the clean ride table below ``folder`` and return it.

    Versions are compared, so neither the order of archives nor a repeated run matters.  A table
    without the new columns gains them; its older rows read NULL there.
    """
    table = f"{folder}/rides"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rides = zip_rides(batch)
        upsert_partitions(batch.sparkSession, table, rides, ["ride_id"], PARTITION, VERSION_ORDER, stage_id=str(batch_id))

    run_until_caught_up(source.writeStream.foreachBatch(each_batch), f"{folder}/_checkpoint")
    return spark.read.option("mergeSchema", "true").parquet(table).select(*SILVER_COLUMNS, *NEW_COLUMNS)


def ride_zip_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newly landed ride archives into the clean ride table."""
    folder = state_folder(spark, data_dir, "ride_zip_upsert", [RIDE_ARCHIVES])
    return ride_zip_upsert(spark, parquet_table_stream(spark, data_dir, RIDE_ARCHIVES), folder)
