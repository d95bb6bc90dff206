"""Serving layer: wide views for analysts, masked copies for restricted audiences, publishing.

Masked tables are projections of the star written as their own tables, so a restricted
audience reads data that never held a full ride id, a ride timestamp or a station business key.
Access itself is left to the storage layer: each audience gets its own root folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.columns import coarsen_coordinate, day_name, day_type, mask_id, yyyymm
from ridemart.operators.relational import join_dimension
from ridemart.plans.star import Star, star_sql
from ridemart.plans.warehouse import current_version, make_current, state_folder, warehouse_star
from ridemart.sources.month_table import MonthTable
from ridemart.sources.sinks import replace_table
from ridemart.sources.tables import HOLIDAY_LOADS, RIDE_LOADS, WEATHER_FETCHES

WEATHER_VIEW_MEASURES = [
    "temperature_mean",
    "temperature_max",
    "temperature_min",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "shortwave_radiation_sum",
]


@dataclass
class MaskedStar:
    """Masked copies of the fact, station and date tables, with the dimensions safe to share."""

    fact_bike_ride_masked: DataFrame
    dim_station_masked: DataFrame
    dim_time_masked: DataFrame
    dim_weather: DataFrame
    dim_user_type: DataFrame
    dim_bike_type: DataFrame


def fact_bike_ride_masked(star: Star) -> DataFrame:
    """Every fact row with the ride id reduced to '***' + its last three characters, no timestamps."""
    f = star.fact_bike_ride
    return f.select(
        mask_id("ride_id").alias("ride_id_masked"),
        "trip_minutes",
        "weather_id",
        "start_date_id",
        "user_type_id",
        "bike_type_id",
        "end_station_id",
    )


FACT_BIKE_RIDE_MASKED_SQL = star_sql(
    "SELECT '***' || right(ride_id, 3) AS ride_id_masked, trip_minutes, weather_id, start_date_id, user_type_id, "
    "bike_type_id, end_station_id FROM fact_bike_ride"
)


def dim_station_masked(star: Star) -> DataFrame:
    """Stations without business keys, coordinates rounded half-to-even to two decimals."""
    return star.dim_station.select(
        "station_id",
        "station_name",
        coarsen_coordinate("lat").alias("lat_approx"),
        coarsen_coordinate("lng").alias("lng_approx"),
    )


DIM_STATION_MASKED_SQL = star_sql(
    "SELECT station_id, station_name, round_even(lat * 100, 0) / 100 AS lat_approx, "
    "round_even(lng * 100, 0) / 100 AS lng_approx FROM dim_station"
)


def dim_time_masked(star: Star) -> DataFrame:
    """Dates with a Weekday/Weekend day type in place of the weekday, weekend flag and date parts."""
    return star.dim_time.select(
        "time_id",
        F.col("date").alias("ride_date"),
        day_type("is_weekend").alias("day_type"),
        "is_national_holiday",
        "is_new_york_holiday",
        "season",
    )


DIM_TIME_MASKED_SQL = star_sql(
    "SELECT time_id, date AS ride_date, CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, "
    "is_national_holiday, is_new_york_holiday, season FROM dim_time"
)


def masked_star(star: Star) -> MaskedStar:
    """The masked tables as projections of ``star`` (not yet written)."""
    return MaskedStar(
        fact_bike_ride_masked(star),
        dim_station_masked(star),
        dim_time_masked(star),
        star.dim_weather,
        star.dim_user_type,
        star.dim_bike_type,
    )


MASKED_TABLES = ("fact_bike_ride_masked", "dim_station_masked", "dim_time_masked")


def write_masked(spark: SparkSession, star: Star, root: str) -> MaskedStar:
    """Write the masked tables under ``root`` and read them back."""
    masked = masked_star(star)
    for name in MASKED_TABLES:
        replace_table(getattr(masked, name), f"{root}/{name}")
    return open_masked(spark, star, root)


def open_masked(spark: SparkSession, star: Star, root: str) -> MaskedStar:
    """Open masked tables that were written under ``root``."""
    masked = masked_star(star)
    return replace(masked, **{n: spark.read.schema(getattr(masked, n).schema).parquet(f"{root}/{n}") for n in MASKED_TABLES})


def current_masked(spark: SparkSession, star: Star) -> MaskedStar:
    """The masked tables of a build, written on first use and only read from then on."""
    home = f"{_serving_root(star)}/masked"
    version = current_version(spark, home)
    if version is None:
        version = uuid.uuid4().hex[:12]
        write_masked(spark, star, f"{home}/{version}")
        make_current(spark, home, version)
    return open_masked(spark, star, f"{home}/{version}")


def v_bike_ride_full(star: Star) -> DataFrame:
    """Each ride with its calendar, weather (no code), rider, end-station and bike attributes.

    Left joins keep every fact row; weather columns are NULL for days without weather.
    """
    f = star.fact_bike_ride
    t = star.dim_time.select(
        F.col("time_id").alias("start_date_id"),
        F.col("date").alias("ride_date"),
        "season",
        "is_weekend",
        "weekday",
        "is_national_holiday",
        "is_new_york_holiday",
    )
    w = star.dim_weather.select("weather_id", *WEATHER_VIEW_MEASURES)
    s = star.dim_station.select(F.col("station_id").alias("end_station_id"), F.col("station_name").alias("end_station_name"), "lat", "lng")
    rides = join_dimension(f, t, "start_date_id", "left")
    rides = join_dimension(rides, w, "weather_id", "left")
    rides = join_dimension(rides, star.dim_user_type, "user_type_id", "left")
    rides = join_dimension(rides, s, "end_station_id", "left")
    rides = join_dimension(rides, star.dim_bike_type, "bike_type_id", "left")
    return rides.select(
        "ride_id",
        "trip_minutes",
        "started_at",
        "ended_at",
        "ride_date",
        "season",
        "is_weekend",
        "weekday",
        "is_national_holiday",
        "is_new_york_holiday",
        *WEATHER_VIEW_MEASURES,
        "user_type_name",
        "end_station_name",
        "lat",
        "lng",
        "bike_type_name",
    )


_WEATHER_SQL_COLS = ", ".join(f"w.{m}" for m in WEATHER_VIEW_MEASURES)

V_BIKE_RIDE_FULL_SQL = star_sql(
    "SELECT f.ride_id, f.trip_minutes, f.started_at, f.ended_at, t.date AS ride_date, t.season, t.is_weekend, "
    "t.weekday, t.is_national_holiday, t.is_new_york_holiday, " + _WEATHER_SQL_COLS + ", u.user_type_name, "
    "s.station_name AS end_station_name, s.lat, s.lng, b.bike_type_name FROM fact_bike_ride f "
    "LEFT JOIN dim_time t ON t.time_id = f.start_date_id LEFT JOIN dim_weather w ON w.weather_id = f.weather_id "
    "LEFT JOIN dim_user_type u ON u.user_type_id = f.user_type_id "
    "LEFT JOIN dim_station s ON s.station_id = f.end_station_id "
    "LEFT JOIN dim_bike_type b ON b.bike_type_id = f.bike_type_id"
)


def v_bike_ride_limited(masked: MaskedStar) -> DataFrame:
    """Wide ride record built only from masked tables and the weather, rider and bike dimensions."""
    f = masked.fact_bike_ride_masked
    t = masked.dim_time_masked.select(
        F.col("time_id").alias("start_date_id"),
        "ride_date",
        "season",
        "day_type",
        "is_national_holiday",
        "is_new_york_holiday",
    )
    w = masked.dim_weather.select("weather_id", *WEATHER_VIEW_MEASURES)
    s = masked.dim_station_masked.select(
        F.col("station_id").alias("end_station_id"), F.col("station_name").alias("end_station_name"), "lat_approx", "lng_approx"
    )
    rides = join_dimension(f, t, "start_date_id", "left")
    rides = join_dimension(rides, w, "weather_id", "left")
    rides = join_dimension(rides, masked.dim_user_type, "user_type_id", "left")
    rides = join_dimension(rides, s, "end_station_id", "left")
    rides = join_dimension(rides, masked.dim_bike_type, "bike_type_id", "left")
    return rides.select(
        "ride_id_masked",
        "trip_minutes",
        "ride_date",
        "season",
        "day_type",
        "is_national_holiday",
        "is_new_york_holiday",
        *WEATHER_VIEW_MEASURES,
        "user_type_name",
        "end_station_name",
        "lat_approx",
        "lng_approx",
        "bike_type_name",
    )


V_BIKE_RIDE_LIMITED_SQL = star_sql(
    "SELECT '***' || right(f.ride_id, 3) AS ride_id_masked, f.trip_minutes, t.date AS ride_date, t.season, "
    "CASE WHEN t.is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, t.is_national_holiday, "
    "t.is_new_york_holiday, " + _WEATHER_SQL_COLS + ", u.user_type_name, s.station_name AS end_station_name, "
    "round_even(s.lat * 100, 0) / 100 AS lat_approx, round_even(s.lng * 100, 0) / 100 AS lng_approx, "
    "b.bike_type_name FROM fact_bike_ride f "
    "LEFT JOIN dim_time t ON t.time_id = f.start_date_id LEFT JOIN dim_weather w ON w.weather_id = f.weather_id "
    "LEFT JOIN dim_user_type u ON u.user_type_id = f.user_type_id "
    "LEFT JOIN dim_station s ON s.station_id = f.end_station_id "
    "LEFT JOIN dim_bike_type b ON b.bike_type_id = f.bike_type_id"
)


def v_usage_daily_full(star: Star) -> DataFrame:
    """Ride count and mean whole minutes per ISO weekday, with day names (at most seven rows).

    Only the date dimension is joined: the weekday is all this summary needs.
    """
    cal = star.dim_time.select(F.col("time_id").alias("start_date_id"), "weekday")
    rides = join_dimension(star.fact_bike_ride, cal, "start_date_id", "left")
    return (
        rides.groupBy(F.col("weekday").alias("day_number"))
        .agg(F.count("*").alias("total_rides"), F.avg("trip_minutes").alias("avg_trip_minutes"))
        .select("day_number", day_name("day_number").alias("day_name"), "total_rides", "avg_trip_minutes")
        .orderBy("day_number")
    )


V_USAGE_DAILY_FULL_SQL = star_sql(
    "SELECT t.weekday AS day_number, ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', "
    "'Sunday'][t.weekday] AS day_name, count(*) AS total_rides, avg(f.trip_minutes) AS avg_trip_minutes "
    "FROM fact_bike_ride f LEFT JOIN dim_time t ON t.time_id = f.start_date_id GROUP BY ALL ORDER BY 1"
)


def v_usage_daily_limited(masked: MaskedStar) -> DataFrame:
    """Ride count and mean whole minutes for weekdays and weekends, from the masked tables."""
    cal = masked.dim_time_masked.select(F.col("time_id").alias("start_date_id"), "day_type")
    rides = join_dimension(masked.fact_bike_ride_masked, cal, "start_date_id", "left")
    return (
        rides.groupBy("day_type")
        .agg(F.count("*").alias("total_rides"), F.avg("trip_minutes").alias("avg_trip_minutes"))
        .orderBy("day_type")
    )


V_USAGE_DAILY_LIMITED_SQL = star_sql(
    "SELECT CASE WHEN t.is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS total_rides, "
    "avg(f.trip_minutes) AS avg_trip_minutes FROM fact_bike_ride f "
    "LEFT JOIN dim_time t ON t.time_id = f.start_date_id GROUP BY ALL ORDER BY 1"
)


def duration_by_user_view(view: DataFrame) -> DataFrame:
    """Mean whole trip minutes per rider type over a wide ride view (full or limited)."""
    return view.groupBy("user_type_name").agg(F.avg("trip_minutes").alias("avg_trip_minutes")).orderBy("user_type_name")


DURATION_BY_USER_VIEW_SQL = star_sql(
    "SELECT u.user_type_name, avg(f.trip_minutes) AS avg_trip_minutes FROM fact_bike_ride f "
    "LEFT JOIN dim_user_type u ON u.user_type_id = f.user_type_id GROUP BY ALL ORDER BY 1"
)


# Datasets each audience may read.
FULL_ROLE = "analyst_full"
LIMITED_ROLE = "analyst_limited"
ROLE_DATASETS = {
    FULL_ROLE: [
        "dim_user_type",
        "dim_bike_type",
        "dim_station",
        "dim_time",
        "dim_weather",
        "fact_bike_ride",
        "v_bike_ride_full",
        "v_usage_daily_full",
    ],
    LIMITED_ROLE: [
        "fact_bike_ride_masked",
        "dim_station_masked",
        "dim_time_masked",
        "dim_weather",
        "dim_user_type",
        "dim_bike_type",
        "v_bike_ride_limited",
        "v_usage_daily_limited",
    ],
}


def role_datasets(star: Star, masked: MaskedStar, role: str) -> dict[str, DataFrame]:
    """The datasets of one audience, by name."""
    available = {
        "dim_user_type": star.dim_user_type,
        "dim_bike_type": star.dim_bike_type,
        "dim_station": star.dim_station,
        "dim_time": star.dim_time,
        "dim_weather": star.dim_weather,
        "fact_bike_ride": star.fact_bike_ride,
        "v_bike_ride_full": v_bike_ride_full(star),
        "v_usage_daily_full": v_usage_daily_full(star),
        "fact_bike_ride_masked": masked.fact_bike_ride_masked,
        "dim_station_masked": masked.dim_station_masked,
        "dim_time_masked": masked.dim_time_masked,
        "v_bike_ride_limited": v_bike_ride_limited(masked),
        "v_usage_daily_limited": v_usage_daily_limited(masked),
    }
    return {name: available[name] for name in ROLE_DATASETS[role]}


# Datasets with a row per ride, which are published in parts.
RIDE_DATASETS = ("fact_bike_ride", "fact_bike_ride_masked", "v_bike_ride_full", "v_bike_ride_limited")
PART = "part"


def part_of(name: str, df: DataFrame) -> Column:
    """Number of the part that a row is published in: about a month of rides; small datasets have one part."""
    if name not in RIDE_DATASETS:
        return F.lit(0)
    month = F.floor(F.col("start_date_id") / 31) if "start_date_id" in df.columns else yyyymm("ride_date")
    return F.coalesce(month.cast("int"), F.lit(0))


def publish_dataset(spark: SparkSession, name: str, df: DataFrame, path: str) -> int:
    """Bring the published copy at ``path`` up to date, and return its number of rows.

    Only parts whose rows differ from the published ones are copied.  The copy then changes in one step,
    so readers see all of the old rows or all of the new ones.
    """
    table = MonthTable(spark, path, PART)
    rows = df.withColumn(PART, part_of(name, df))
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).cast("string")
    found = rows.groupBy(PART).agg(F.count("*").alias("n"), F.concat_ws(":", F.count("*"), digest).alias("digest")).collect()
    columns = ",".join(df.columns)
    digests = {f"part {r[PART]}": f"{columns}:{r['digest']}" for r in found}
    held = {f"part {m}": table.notes.get(f"part {m}") for m in table.months}
    changed = [int(k.split()[1]) for k in digests.keys() | held.keys() if digests.get(k) != held.get(k)]
    if changed or not table.entry.version:
        # Rides are read from tables stored by month, so those of a part lie together.
        table.replace_months(rows.where(F.col(PART).isin(changed)), changed, digests, together=name in RIDE_DATASETS)
    return sum(r["n"] for r in found)


def open_published(spark: SparkSession, root: str, role: str, name: str) -> DataFrame:
    """A dataset as last published for an audience."""
    return MonthTable(spark, f"{root}/{role}/{name}", PART).read().drop(PART)


def publish_for_role(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Publish each audience's datasets under ``<root>/<role>/<dataset>`` and report their row counts.

    ``open_published`` reads them.  The limited root receives only masked or safe tables.
    """
    masked = masked_star(star)
    rows = []
    for role in (FULL_ROLE, LIMITED_ROLE):
        for name, df in role_datasets(star, masked, role).items():
            rows.append((role, name, publish_dataset(spark, name, df, f"{root}/{role}/{name}")))
    return spark.createDataFrame(rows, "role string, dataset string, row_count bigint")


def published_root(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Folder of everything published from the inputs in ``data_dir``; it stays when more data lands."""
    return state_folder(spark, data_dir, "published", [RIDE_LOADS, WEATHER_FETCHES, HOLIDAY_LOADS], root)


def _serving_root(star: Star) -> str:
    return f"{star.location}/serving"


def fact_bike_ride_masked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked ride fact for restricted analysts, as written."""
    star = warehouse_star(spark, data_dir)
    return current_masked(spark, star).fact_bike_ride_masked


def dim_station_masked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked station dimension, as written."""
    star = warehouse_star(spark, data_dir)
    return current_masked(spark, star).dim_station_masked


def dim_time_masked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masked date dimension, as written."""
    star = warehouse_star(spark, data_dir)
    return current_masked(spark, star).dim_time_masked


def v_bike_ride_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide ride record for full-access analysts."""
    return v_bike_ride_full(warehouse_star(spark, data_dir))


def v_bike_ride_limited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide ride record for restricted analysts, read from the written masked tables."""
    star = warehouse_star(spark, data_dir)
    return v_bike_ride_limited(current_masked(spark, star))


def v_usage_daily_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per ISO weekday for full-access analysts."""
    return v_usage_daily_full(warehouse_star(spark, data_dir))


def v_usage_daily_limited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per day type for restricted analysts, read from the written masked tables."""
    star = warehouse_star(spark, data_dir)
    return v_usage_daily_limited(current_masked(spark, star))


def duration_by_user_view_job(spark: SparkSession, data_dir: str, view: str = "full") -> DataFrame:
    """Mean whole trip minutes per rider type over the 'full' or 'limited' wide view."""
    star = warehouse_star(spark, data_dir)
    if view == "full":
        return duration_by_user_view(v_bike_ride_full(star))
    if view == "limited":
        return duration_by_user_view(v_bike_ride_limited(current_masked(spark, star)))
    raise ValueError(f"view must be 'full' or 'limited', not {view!r}")


def publish_for_role_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every audience's datasets; months that didn't change since the last time stay as they are."""
    return publish_for_role(spark, warehouse_star(spark, data_dir), published_root(spark, data_dir))


def register_views(star: Star, masked: MaskedStar | None = None) -> list[str]:
    """Name the star's tables and the serving views as temporary views for ``spark.sql``.

    Returns the registered names.  Views are lazy: each query reads the written tables.
    """
    views = {name: getattr(star, name) for name in Star.table_names()}
    views["v_bike_ride_full"] = v_bike_ride_full(star)
    views["v_usage_daily_full"] = v_usage_daily_full(star)
    if masked is not None:
        for name in MASKED_TABLES:
            views[name] = getattr(masked, name)
        views["v_bike_ride_limited"] = v_bike_ride_limited(masked)
        views["v_usage_daily_limited"] = v_usage_daily_limited(masked)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
