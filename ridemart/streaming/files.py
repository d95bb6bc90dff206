"""Incremental ingest of landed ride files: each file loaded into bronze exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.columns import yyyymm
from ridemart.plans.ingest import RIDE_COLUMNS
from ridemart.plans.warehouse import state_folder
from ridemart.sources.ride_csv import clean_extract, read_ride_files
from ridemart.sources.sinks import MONTH_COLUMN
from ridemart.sources.tables import RIDE_FILES
from ridemart.streaming.common import parquet_table_stream, run_until_caught_up


def ride_file_stream_ingest(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Parse streamed landed files into bronze rides, stamped with the trigger's time.

    Parsing is stateless, so it runs inside the stream; the Parquet file sink commits each
    micro-batch once (its log and the checkpoint make a restart load no file twice), and the
    run stops after the backlog.  Returns the bronze table's ride columns, source and stamp.
    """
    rides = clean_extract(read_ride_files(files), station_name="")
    stamped = rides.select(*RIDE_COLUMNS, "source").withColumn("_ingested_at", F.current_timestamp())
    bronze = f"{folder}/bronze_rides"
    writer = (
        stamped.withColumn(MONTH_COLUMN, yyyymm("started_at"))
        .writeStream.format("parquet")
        .partitionBy(MONTH_COLUMN)
        .option("path", bronze)
        .outputMode("append")
    )
    run_until_caught_up(writer, f"{folder}/_checkpoint")
    return spark.read.parquet(bronze).select(*RIDE_COLUMNS, "source", "_ingested_at")


def ride_file_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed ride files into bronze (resumes from its checkpoint)."""
    folder = state_folder(spark, data_dir, "ride_file_stream_ingest", [RIDE_FILES])
    return ride_file_stream_ingest(spark, parquet_table_stream(spark, data_dir, RIDE_FILES), folder)
