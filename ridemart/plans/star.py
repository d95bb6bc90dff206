"""Gold star schema: five dimensions with integer surrogate keys and the ride-grain fact."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions.columns import iso_weekday, season, weekend_flag, yyyymm
from ridemart.operators.relational import collapse_by_key, join_dimension, stack_endpoints, surrogate_keys
from ridemart.plans.silver import SILVER_HOLIDAYS_CTE, SILVER_TRIPS_CTE, SILVER_WEATHER_CTE
from ridemart.schemas import (
    DIM_BIKE_TYPE,
    DIM_STATION,
    DIM_TIME,
    DIM_USER_TYPE,
    DIM_WEATHER,
    FACT_BIKE_RIDE,
    conform,
)


@dataclass
class Star:
    """The silver tables and the gold star built from them."""

    silver_trips: DataFrame
    silver_weather: DataFrame
    silver_holidays: DataFrame
    dim_user_type: DataFrame
    dim_bike_type: DataFrame
    dim_station: DataFrame
    dim_time: DataFrame
    dim_weather: DataFrame
    fact_bike_ride: DataFrame
    # Folder of the build the tables were read from ('' for a star that was not written).
    location: str = ""

    @classmethod
    def table_names(cls) -> list[str]:
        return [f.name for f in fields(cls) if f.name != "location"]


def dim_user_type(trips: DataFrame) -> DataFrame:
    """Distinct rider types of the clean rides, numbered in binary order of the names."""
    names = trips.select(F.col("user_type").alias("user_type_name"))
    return conform(surrogate_keys(names, ["user_type_name"], "user_type_id"), DIM_USER_TYPE)


def dim_bike_type(trips: DataFrame) -> DataFrame:
    """Distinct bike types of the clean rides, numbered in binary order of the names."""
    names = trips.select(F.col("bike_type").alias("bike_type_name"))
    return conform(surrogate_keys(names, ["bike_type_name"], "bike_type_id"), DIM_BIKE_TYPE)


def station_observations(trips: DataFrame) -> DataFrame:
    """Both ends of every clean ride as (key, name, lat, lng) seen at the ride's start time."""
    return stack_endpoints(trips, extra=["started_at", "ride_date"])


def number_stations(observations: DataFrame) -> DataFrame:
    """Every observed station with the name and position of its newest observation.

    Ties on time go to the greatest (name, lat, lng).  Ids follow binary business-key order.
    The per-key pick aggregates partially before its shuffle, so a station with a large share
    of all rides is reduced map-side.
    """
    latest = collapse_by_key(
        observations,
        ["station_business_key"],
        ["station_name", "lat", "lng"],
        ["started_at", "station_name", "lat", "lng"],
    )
    numbered = latest.withColumn(
        "station_id", F.row_number().over(Window.orderBy("station_business_key")).cast("bigint")
    )
    return conform(numbered, DIM_STATION)


def dim_station(trips: DataFrame) -> DataFrame:
    """Every station seen at either end of a clean ride."""
    return number_stations(station_observations(trips))


def dim_time(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Dates that have clean rides, with date parts and calendar flags.

    A date missing from the calendar gets holiday flags 0, and its weekend flag and season are
    computed from the date itself.
    """
    dates = surrogate_keys(trips.select(F.col("ride_date").alias("date")), ["date"], "time_id")
    joined = join_dimension(dates, holidays, "date", "left")
    out = joined.select(
        "time_id",
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        iso_weekday("date").alias("weekday"),
        F.coalesce("is_national_holiday", F.lit(0)).alias("is_national_holiday"),
        F.coalesce("is_new_york_holiday", F.lit(0)).alias("is_new_york_holiday"),
        F.coalesce("is_weekend", weekend_flag("date")).alias("is_weekend"),
        F.coalesce("season", season("date")).alias("season"),
    )
    return conform(out, DIM_TIME)


def dim_weather(weather: DataFrame) -> DataFrame:
    """Every weather day, with or without rides, numbered by date."""
    numbered = weather.withColumn("weather_id", F.row_number().over(Window.orderBy("date")).cast("bigint"))
    return conform(numbered, DIM_WEATHER)


def fact_bike_ride(
    trips: DataFrame,
    d_time: DataFrame,
    d_station: DataFrame,
    d_user: DataFrame,
    d_bike: DataFrame,
    d_weather: DataFrame,
    with_ride_month: bool = False,
    with_start_station: bool = False,
) -> DataFrame:
    """One row per clean ride with keys to date, end station, rider type, bike type and weather.

    ``with_start_station`` adds ``start_station_id``, the start station's key, for fleets with
    many start stations (the default layout keys only the end station).

    Every dimension is joined by broadcast after a size check, so the ride-grain side is never
    shuffled.  Dimensions are built from these same rides, so the four inner joins drop nothing;
    weather is a left join and its key is NULL for days without weather.
    """
    fact = join_dimension(
        trips, d_time.select(F.col("date").alias("ride_date"), F.col("time_id").alias("start_date_id")), "ride_date"
    )
    fact = join_dimension(
        fact,
        d_station.select(
            F.col("station_business_key").alias("end_station_business_key"),
            F.col("station_id").alias("end_station_id"),
        ),
        "end_station_business_key",
    )
    fact = join_dimension(fact, d_user.withColumnRenamed("user_type_name", "user_type"), "user_type")
    fact = join_dimension(fact, d_bike.withColumnRenamed("bike_type_name", "bike_type"), "bike_type")
    fact = join_dimension(
        fact, d_weather.select(F.col("date").alias("ride_date"), "weather_id"), "ride_date", "left"
    )
    fields = list(FACT_BIKE_RIDE)
    if with_start_station:
        fact = join_dimension(
            fact,
            d_station.select(
                F.col("station_business_key").alias("start_station_business_key"),
                F.col("station_id").alias("start_station_id"),
            ),
            "start_station_business_key",
        )
        fields.insert(2, ("start_station_id", "bigint"))
    out = conform(fact, fields)
    if with_ride_month:
        out = out.withColumn("ride_month", yyyymm("started_at"))
    return out


# DuckDB statement of the star over views named after the input tables: the silver fragments
# followed by the five dimensions and the fact, as WITH-clause entries.
def _star_cte() -> str:
    return (
        SILVER_TRIPS_CTE
        + ","
        + SILVER_WEATHER_CTE
        + ","
        + SILVER_HOLIDAYS_CTE
        + """,
dim_user_type AS (
    SELECT CAST(row_number() OVER (ORDER BY user_type_name) AS BIGINT) AS user_type_id, user_type_name
    FROM (SELECT DISTINCT user_type AS user_type_name FROM silver_trips)
),
dim_bike_type AS (
    SELECT CAST(row_number() OVER (ORDER BY bike_type_name) AS BIGINT) AS bike_type_id, bike_type_name
    FROM (SELECT DISTINCT bike_type AS bike_type_name FROM silver_trips)
),
station_observations AS (
    SELECT start_station_business_key AS station_business_key, start_station_name AS station_name,
           start_lat AS lat, start_lng AS lng, started_at, ride_date FROM silver_trips
    UNION ALL
    SELECT end_station_business_key, end_station_name, end_lat, end_lng, started_at, ride_date FROM silver_trips
),
dim_station AS (
    SELECT CAST(row_number() OVER (ORDER BY station_business_key) AS BIGINT) AS station_id,
           station_business_key, station_name, lat, lng
    FROM (SELECT *, row_number() OVER (PARTITION BY station_business_key
                                       ORDER BY started_at DESC, station_name DESC, lat DESC, lng DESC) AS rn
          FROM station_observations)
    WHERE rn = 1
),
dim_time AS (
    SELECT CAST(row_number() OVER (ORDER BY d.date) AS BIGINT) AS time_id, d.date,
           CAST(day(d.date) AS INTEGER) AS day, CAST(month(d.date) AS INTEGER) AS month,
           CAST(year(d.date) AS INTEGER) AS year, CAST(isodow(d.date) AS INTEGER) AS weekday,
           CAST(coalesce(h.is_national_holiday, 0) AS INTEGER) AS is_national_holiday,
           CAST(coalesce(h.is_new_york_holiday, 0) AS INTEGER) AS is_new_york_holiday,
           CAST(coalesce(h.is_weekend, CASE WHEN isodow(d.date) >= 6 THEN 1 ELSE 0 END) AS INTEGER) AS is_weekend,
           coalesce(h.season, CASE WHEN month(d.date) IN (12, 1, 2) THEN 'winter'
                                   WHEN month(d.date) IN (3, 4, 5) THEN 'spring'
                                   WHEN month(d.date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END) AS season
    FROM (SELECT DISTINCT ride_date AS date FROM silver_trips) d LEFT JOIN silver_holidays h ON h.date = d.date
),
dim_weather AS (
    SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS weather_id, date, weather_code,
           temperature_mean, temperature_max, temperature_min, rain_sum, snowfall_sum,
           precipitation_hours, wind_speed_10m_max, shortwave_radiation_sum
    FROM silver_weather
),
fact_bike_ride AS (
    SELECT t.ride_id, dt.time_id AS start_date_id, ds.station_id AS end_station_id, du.user_type_id,
           db.bike_type_id, dw.weather_id, t.trip_minutes, t.started_at, t.ended_at
    FROM silver_trips t
    JOIN dim_time dt ON dt.date = t.ride_date
    JOIN dim_station ds ON ds.station_business_key = t.end_station_business_key
    JOIN dim_user_type du ON du.user_type_name = t.user_type
    JOIN dim_bike_type db ON db.bike_type_name = t.bike_type
    LEFT JOIN dim_weather dw ON dw.date = t.ride_date
)"""
    )


STAR_CTE = _star_cte()


def star_sql(select: str) -> str:
    """A DuckDB statement: the star's WITH clause followed by ``select``."""
    return "WITH " + STAR_CTE + "\n" + select


DIM_USER_TYPE_SQL = star_sql("SELECT * FROM dim_user_type")
DIM_BIKE_TYPE_SQL = star_sql("SELECT * FROM dim_bike_type")
DIM_STATION_SQL = star_sql("SELECT * FROM dim_station")
DIM_TIME_SQL = star_sql("SELECT * FROM dim_time")
DIM_WEATHER_SQL = star_sql("SELECT * FROM dim_weather")
FACT_BIKE_RIDE_SQL = star_sql("SELECT * FROM fact_bike_ride")


def _job(table: str):
    def job(spark, data_dir: str) -> DataFrame:
        from ridemart.plans.warehouse import warehouse_star

        return getattr(warehouse_star(spark, data_dir), table)

    job.__name__ = f"{table}_job"
    job.__doc__ = f"The {table} table as written by the warehouse refresh for the inputs in ``data_dir``."
    return job


dim_user_type_job = _job("dim_user_type")
dim_bike_type_job = _job("dim_bike_type")
dim_station_job = _job("dim_station")
dim_time_job = _job("dim_time")
dim_weather_job = _job("dim_weather")
fact_bike_ride_job = _job("fact_bike_ride")
