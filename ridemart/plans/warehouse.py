"""Building and opening the warehouse: silver tables and the gold star, written once per input.

A refresh writes every table under one build folder and then records that folder in a small
marker.  Jobs that need the star open the recorded build for the same inputs, so the silver
tables and dimensions are computed once and read many times, and each later step reads written
tables whose sizes Spark knows (the dimension broadcasts rely on that).
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridemart import schemas
from ridemart.functions.columns import yyyymm
from ridemart.plans import silver as silver_models
from ridemart.plans import star as star_models
from ridemart.plans.star import Star
from ridemart.session import work_root
from ridemart.sources.sinks import replace_table
from ridemart.sources.tables import (
    HOLIDAY_LOADS,
    RIDE_LOADS,
    WEATHER_FETCHES,
    input_files,
    input_fingerprint,
    read_table,
)

TABLE_FIELDS = {
    "silver_trips": schemas.SILVER_TRIPS,
    "silver_weather": schemas.SILVER_WEATHER,
    "silver_holidays": schemas.SILVER_HOLIDAYS,
    "dim_user_type": schemas.DIM_USER_TYPE,
    "dim_bike_type": schemas.DIM_BIKE_TYPE,
    "dim_station": schemas.DIM_STATION,
    "dim_time": schemas.DIM_TIME,
    "dim_weather": schemas.DIM_WEATHER,
    "fact_bike_ride": schemas.FACT_BIKE_RIDE,
}

# Ride-grain tables are partitioned by ride month; the rest are small and written whole.
PARTITION_COLUMN = "ride_month"
PARTITIONED = {"silver_trips": "ride_date", "fact_bike_ride": "started_at"}
SORT_KEYS = {"silver_trips": ["ride_date", "ride_id"], "fact_bike_ride": ["start_date_id", "ride_id"]}

# Raise this when state kept by older versions of the incremental jobs can't be carried on.
STATE_VERSION = 2

_build_lock = threading.Lock()
# Builds opened by this process, by (Spark application, build folder).
_opened: dict[tuple[str, str], Star] = {}


def open_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a written warehouse table with its declared columns (partition column dropped).

    The schema is given, so opening a table reads no file footers.
    """
    fields = TABLE_FIELDS[name] + ([(PARTITION_COLUMN, "int")] if name in PARTITIONED else [])
    return schemas.conform(spark.read.schema(schemas.ddl(fields)).parquet(path), TABLE_FIELDS[name])


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one warehouse table, partitioning ride-grain tables by ride month.

    The rides of a month lie together in ``df`` already.
    """
    if name in PARTITIONED:
        df = df.withColumn(PARTITION_COLUMN, yyyymm(PARTITIONED[name]))
        replace_table(df, path, partition_by=PARTITION_COLUMN, sort_by=SORT_KEYS[name], together=True)
    else:
        replace_table(df.repartition(1), path)


def build_star(
    spark: SparkSession, ride_loads: DataFrame, weather_fetches: DataFrame, holiday_loads: DataFrame, base: str
) -> Star:
    """Refresh every silver and gold table under ``base`` and return them opened for reading."""

    def materialize(name: str, df: DataFrame) -> DataFrame:
        path = f"{base}/{name}"
        write_table(df, path, name)
        return open_table(spark, path, name)

    rides = silver_models.newest_valid_versions_by_month(ride_loads)
    trips = materialize("silver_trips", silver_models.shape_trips(rides))
    weather = materialize("silver_weather", silver_models.silver_weather(weather_fetches))
    holidays = materialize("silver_holidays", silver_models.silver_holidays(holiday_loads))
    d_user = materialize("dim_user_type", star_models.dim_user_type(trips))
    d_bike = materialize("dim_bike_type", star_models.dim_bike_type(trips))
    d_station = materialize("dim_station", star_models.dim_station(trips))
    d_time = materialize("dim_time", star_models.dim_time(trips, holidays))
    d_weather = materialize("dim_weather", star_models.dim_weather(weather))
    fact = materialize(
        "fact_bike_ride", star_models.fact_bike_ride(trips, d_time, d_station, d_user, d_bike, d_weather)
    )
    return Star(trips, weather, holidays, d_user, d_bike, d_station, d_time, d_weather, fact, base)


def open_star(spark: SparkSession, base: str) -> Star:
    """Open a completed build (once per process; builds are never modified after completion)."""
    key = (spark.sparkContext.applicationId, base)
    if key not in _opened:
        tables = {name: open_table(spark, f"{base}/{name}", name) for name in Star.table_names()}
        _opened[key] = Star(**tables, location=base)
    return _opened[key]


def current_version(spark: SparkSession, home: str) -> str | None:
    """The folder below ``home`` that was last made current, if any was."""
    try:
        return spark.read.schema("build string").json(f"{home}/_current").first()["build"]
    except AnalysisException:
        return None


def make_current(spark: SparkSession, home: str, version: str) -> None:
    """Serve the folder ``version`` below ``home`` from now on."""
    marker = spark.createDataFrame([(version,)], "build string").coalesce(1)
    marker.write.mode("overwrite").json(f"{home}/_current")


def warehouse_home(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Folder of all builds for the inputs in ``data_dir``: ``<root>/warehouse/<input digest>``.

    ``root`` defaults to the session's shared work folder.
    """
    digest = input_fingerprint(spark, data_dir, [RIDE_LOADS, WEATHER_FETCHES, HOLIDAY_LOADS])
    return f"{root or work_root(spark)}/warehouse/{digest}"


def new_build(spark: SparkSession, data_dir: str, home: str) -> tuple[str, Star]:
    """Build the star in a new folder below ``home``, without making it current."""
    version = uuid.uuid4().hex[:12]
    inputs = [read_table(spark, data_dir, name) for name in (RIDE_LOADS, WEATHER_FETCHES, HOLIDAY_LOADS)]
    return version, build_star(spark, *inputs, f"{home}/{version}")


def warehouse_star(spark: SparkSession, data_dir: str, root: str | None = None) -> Star:
    """The current star for the inputs in ``data_dir``; built first if these inputs have none."""
    home = warehouse_home(spark, data_dir, root)
    with _build_lock:
        version = current_version(spark, home)
        if version is None:
            version, _ = new_build(spark, data_dir, home)
            make_current(spark, home, version)
        return open_star(spark, f"{home}/{version}")


def job_folder(spark: SparkSession, data_dir: str, name: str, inputs: list[str], root: str | None = None) -> str:
    """Output folder of job ``name`` for the given input tables of ``data_dir``."""
    root = root or work_root(spark)
    return f"{root}/jobs/{name}/{input_fingerprint(spark, data_dir, inputs)}"


def state_folder(spark: SparkSession, data_dir: str, name: str, inputs: list[str], root: str | None = None) -> str:
    """Folder that job ``name`` keeps between its runs over the given input tables of ``data_dir``.

    New input files, and files that are no longer there, leave the folder as it is: the job goes on
    from where it was, and what it has taken stays.  Only when a file that it has been given has other
    contents now does it start afresh in a new folder.
    """
    place = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    home = f"{root or work_root(spark)}/state/{name}-{STATE_VERSION}/{place}"
    files = input_files(spark, data_dir, inputs)
    version = current_version(spark, home)
    if version is not None:
        given = spark.read.parquet(f"{home}/{version}/files")
        new = files.join(given, files.columns, "left_anti").cache()
        if new.join(given, "path", "left_semi").isEmpty():
            new.write.mode("append").parquet(f"{home}/{version}/files")
            return f"{home}/{version}"
    version = uuid.uuid4().hex[:12]
    files.write.parquet(f"{home}/{version}/files")
    make_current(spark, home, version)
    return f"{home}/{version}"
