"""Bronze-level audits: weather payloads and revisions, load reconciliation, ride versions, quarantine."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.cleaning import is_valid_ride, quarantine
from ridemart.plans.silver import SILVER_TRIPS_CTE, WEATHER_DAYS_CTE, newest_valid_versions
from ridemart.plans.warehouse import job_folder
from ridemart.schemas import RIDE_FIELDS, WEATHER_MEASURES, WEATHER_UNPACKED, names
from ridemart.sources.sinks import append_partitioned, replace_table
from ridemart.sources.tables import RIDE_LOADS, WEATHER_FETCHES, read_table
from ridemart.sources.weather import unpack_weather

log = logging.getLogger(__name__)


def weather_payload_unpack(
    spark: SparkSession, weather_fetches: DataFrame, bronze_path: str, loaded_at: datetime.datetime | None = None
) -> DataFrame:
    """Unpack responses to one row per day, append them to bronze weather and return this load.

    Rows are stamped with one load time and partitioned by month of ``date``; the row count is
    observed during the write and logged.
    """
    loaded_at = loaded_at or datetime.datetime.now(datetime.timezone.utc)
    days = unpack_weather(weather_fetches)
    stamped = days.withColumn("_ingested_at", F.lit(loaded_at).cast("timestamp")).withColumn(
        "yyyymm", (F.year("date") * 100 + F.month("date")).cast("int")
    )
    append_partitioned(stamped, bronze_path, "yyyymm", ["date", "fetch_id"])
    loaded = spark.read.parquet(bronze_path).where(F.col("_ingested_at") == F.lit(loaded_at).cast("timestamp"))
    log.info("weather_payload_unpack loaded %d rows", loaded.count())
    return loaded.select(*names(WEATHER_UNPACKED))


WEATHER_PAYLOAD_UNPACK_SQL = "WITH " + WEATHER_DAYS_CTE + "\nSELECT * FROM weather_days"


def weather_payload_unpack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every landed weather response into the bronze weather table."""
    bronze = f"{job_folder(spark, data_dir, 'weather_payload_unpack', [WEATHER_FETCHES])}/bronze_weather"
    return weather_payload_unpack(spark, read_table(spark, data_dir, WEATHER_FETCHES), bronze)


def weather_revisions(weather_fetches: DataFrame) -> DataFrame:
    """Per date: responses covering it, distinct versions of the nine measures, first and final rain.

    The first rain total is the oldest response's (ties: smaller fetch_id) and the final one the
    newest response's (ties: greater fetch_id), which is the value the silver table keeps.
    """
    days = unpack_weather(weather_fetches)
    version = F.struct(*WEATHER_MEASURES)
    order = F.struct("fetched_at", "fetch_id")
    return (
        days.groupBy("date")
        .agg(
            F.count_distinct("fetch_id").alias("responses"),
            F.count_distinct(version).alias("versions"),
            F.min_by("rain_sum", order).alias("first_rain_sum"),
            F.max_by("rain_sum", order).alias("final_rain_sum"),
        )
        .select(
            "date",
            "responses",
            "versions",
            (F.col("versions") > 1).alias("revised"),
            "first_rain_sum",
            "final_rain_sum",
        )
        .orderBy("date")
    )


WEATHER_REVISIONS_SQL = (
    "WITH "
    + WEATHER_DAYS_CTE
    + """
SELECT date, count(DISTINCT fetch_id) AS responses,
       count(DISTINCT (weather_code, temperature_2m_mean, temperature_2m_max, temperature_2m_min, rain_sum,
                       snowfall_sum, precipitation_hours, wind_speed_10m_max, shortwave_radiation_sum)) AS versions,
       versions > 1 AS revised,
       arg_min(rain_sum, (fetched_at, fetch_id)) AS first_rain_sum,
       arg_max(rain_sum, (fetched_at, fetch_id)) AS final_rain_sum
FROM weather_days GROUP BY date ORDER BY date"""
)


def weather_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each day's weather was delivered and revised."""
    return weather_revisions(read_table(spark, data_dir, WEATHER_FETCHES))


def load_reconciliation(ride_loads: DataFrame) -> DataFrame:
    """Per load: rows read, rows rejected, distinct valid rides and rides it finally supplies.

    The per-load statistics are one partial aggregation over bronze; the kept rides come from
    the same newest-valid-version choice the silver table makes.
    """
    valid = is_valid_ride()
    stats = ride_loads.groupBy("load_id").agg(
        F.max("_ingested_at").alias("ingested_at"),
        F.count("*").alias("rows_read"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_distinct(F.when(valid, F.col("ride_id"))).alias("valid_rides"),
    )
    kept = newest_valid_versions(ride_loads).groupBy("load_id").agg(F.count("*").alias("rides_kept"))
    return (
        stats.join(kept, "load_id", "left")
        .select(
            "load_id",
            "ingested_at",
            "rows_read",
            "rejected_rows",
            "valid_rides",
            F.coalesce("rides_kept", F.lit(0)).cast("bigint").alias("rides_kept"),
        )
        .orderBy("load_id")
    )


LOAD_RECONCILIATION_SQL = (
    "WITH "
    + SILVER_TRIPS_CTE
    + """,
kept AS (SELECT load_id, count(*) AS rides_kept FROM ranked_rides WHERE rn = 1 GROUP BY load_id),
valid_ids AS (SELECT load_id, count(DISTINCT ride_id) AS valid_rides, count(*) AS valid_rows
              FROM valid_rides GROUP BY load_id)
SELECT r.load_id, max(r._ingested_at) AS ingested_at, count(*) AS rows_read,
       count(*) - coalesce(any_value(v.valid_rows), 0) AS rejected_rows,
       coalesce(any_value(v.valid_rides), 0) AS valid_rides,
       coalesce(any_value(k.rides_kept), 0) AS rides_kept
FROM ride_loads r LEFT JOIN valid_ids v ON v.load_id = r.load_id LEFT JOIN kept k ON k.load_id = r.load_id
GROUP BY r.load_id ORDER BY r.load_id"""
)


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every bronze load with the clean rides it supplies."""
    return load_reconciliation(read_table(spark, data_dir, RIDE_LOADS))


TEXT_FIELDS = {name for name, dtype in RIDE_FIELDS if dtype == "string"}


def takes_several_values(col: str) -> F.Column:
    """Aggregate: True when ``col`` takes more than one value in the group, NULL counting as one.

    Plain min/max/count aggregates, so the check needs no per-value expansion of the rows.
    """
    c = F.col(col)
    mixed_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    # Text is compared through a 64-bit hash so the aggregate keeps fixed-width buffers (a
    # hash aggregate instead of a sort-based one); a collision would need two distinct ids of
    # one ride with equal 64-bit hashes.
    value = F.when(c.isNotNull(), F.xxhash64(c)) if col in TEXT_FIELDS else c
    return (F.min(value) != F.max(value)) | mixed_null


def ride_version_changes(ride_loads: DataFrame) -> DataFrame:
    """Rides delivered in two or more loads: loads, distinct versions and which fields changed.

    A version is a distinct tuple of the twelve ride fields (NULLs equal, NaN equal).  Field
    changes count NULL as a value of its own.
    """
    fields = [name for name, _ in RIDE_FIELDS if name != "ride_id"]
    rides = ride_loads.where(F.col("ride_id").isNotNull() & (F.trim("ride_id") != ""))
    # Counting distinct values copies and shuffles each row several times, so that is left to the few
    # rides that more than one load has.
    several = rides.groupBy("ride_id").agg(F.min("load_id").alias("first"), F.max("load_id").alias("last")).where("first < last")
    return (
        rides.join(several, "ride_id", "left_semi")
        .groupBy("ride_id")
        .agg(
            F.count_distinct("load_id").alias("loads"),
            F.count_distinct(F.struct(*fields)).alias("versions"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
            F.coalesce(takes_several_values("started_at"), F.lit(False)).alias("start_changed"),
            F.coalesce(takes_several_values("ended_at"), F.lit(False)).alias("end_changed"),
            F.coalesce(takes_several_values("end_station_id"), F.lit(False)).alias("end_station_changed"),
        )
        .where(F.col("loads") >= 2)
        .orderBy("ride_id")
    )


_VERSION_FIELDS_SQL = ", ".join(name for name, _ in RIDE_FIELDS if name != "ride_id")

RIDE_VERSION_CHANGES_SQL = f"""
SELECT ride_id, count(DISTINCT load_id) AS loads, count(DISTINCT ({_VERSION_FIELDS_SQL})) AS versions,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       count(DISTINCT (started_at,)) > 1 AS start_changed,
       count(DISTINCT (ended_at,)) > 1 AS end_changed,
       count(DISTINCT (end_station_id,)) > 1 AS end_station_changed
FROM ride_loads WHERE ride_id IS NOT NULL AND trim(ride_id) <> ''
GROUP BY ride_id HAVING count(DISTINCT load_id) >= 2 ORDER BY ride_id"""


def ride_version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides delivered in more than one load and what changed between versions."""
    return ride_version_changes(read_table(spark, data_dir, RIDE_LOADS))


def ride_quarantine(spark: SparkSession, ride_loads: DataFrame, path: str) -> DataFrame:
    """Write rejected bronze rows with their first broken rule to ``path`` and return them."""
    replace_table(quarantine(ride_loads), path, sort_by=["reason", "load_id"])
    return spark.read.parquet(path)


RIDE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN ride_id IS NULL OR trim(ride_id) = '' THEN 'blank_id'
    WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
    WHEN ended_at < started_at THEN 'end_before_start'
    WHEN start_station_name IS NULL OR end_station_name IS NULL OR NOT isfinite(start_lat)
         OR NOT isfinite(start_lng) OR NOT isfinite(end_lat) OR NOT isfinite(end_lng)
         OR start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL THEN 'missing_field'
    WHEN NOT (start_lat BETWEEN 40.4 AND 41.0 AND end_lat BETWEEN 40.4 AND 41.0
              AND start_lng BETWEEN -74.3 AND -73.6 AND end_lng BETWEEN -74.3 AND -73.6) THEN 'outside_area'
  END AS reason FROM ride_loads) WHERE reason IS NOT NULL"""


def ride_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze ride rows the clean table rejects, in their own table."""
    path = f"{job_folder(spark, data_dir, 'ride_quarantine', [RIDE_LOADS])}/ride_quarantine"
    return ride_quarantine(spark, read_table(spark, data_dir, RIDE_LOADS), path)

