"""Column orders and types of the warehouse tables.

Inputs are read with their stored types; outputs are selected and cast in these orders so every
job hands back a stable schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The thirteen ride fields of a landed CSV line, in bronze order.
RIDE_FIELDS = [
    ("ride_id", "string"),
    ("bike_type", "string"),
    ("started_at", "timestamp_ntz"),
    ("ended_at", "timestamp_ntz"),
    ("start_station_name", "string"),
    ("start_station_id", "string"),
    ("end_station_name", "string"),
    ("end_station_id", "string"),
    ("start_lat", "double"),
    ("start_lng", "double"),
    ("end_lat", "double"),
    ("end_lng", "double"),
    ("member_casual", "string"),
]

# Bronze ride rows: the ride fields plus the load bookkeeping.
RIDE_LOADS = RIDE_FIELDS + [
    ("_ingested_at", "timestamp"),
    ("load_id", "bigint"),
    ("source_file", "string"),
]

SILVER_TRIPS = [
    ("ride_id", "string"),
    ("started_at", "timestamp_ntz"),
    ("ended_at", "timestamp_ntz"),
    ("start_station_business_key", "string"),
    ("start_station_name", "string"),
    ("start_lat", "double"),
    ("start_lng", "double"),
    ("end_station_business_key", "string"),
    ("end_station_name", "string"),
    ("end_lat", "double"),
    ("end_lng", "double"),
    ("user_type", "string"),
    ("bike_type", "string"),
    ("trip_minutes", "bigint"),
    ("ride_date", "date"),
]

# The nine daily weather measures in the order of the weather API response.
WEATHER_MEASURES = [
    "weather_code",
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "shortwave_radiation_sum",
]

WEATHER_UNPACKED = [("fetch_id", "bigint"), ("fetched_at", "timestamp"), ("date", "date")] + [
    (m, "float") for m in WEATHER_MEASURES
]

SILVER_WEATHER = [
    ("date", "date"),
    ("temperature_max", "float"),
    ("temperature_min", "float"),
    ("temperature_mean", "float"),
    ("rain_sum", "float"),
    ("snowfall_sum", "float"),
    ("precipitation_hours", "float"),
    ("wind_speed_10m_max", "float"),
    ("shortwave_radiation_sum", "float"),
    ("weather_code", "float"),
]

SILVER_HOLIDAYS = [
    ("date", "date"),
    ("is_national_holiday", "int"),
    ("is_new_york_holiday", "int"),
    ("is_weekend", "int"),
    ("season", "string"),
]

DIM_USER_TYPE = [("user_type_id", "bigint"), ("user_type_name", "string")]
DIM_BIKE_TYPE = [("bike_type_id", "bigint"), ("bike_type_name", "string")]
DIM_STATION = [
    ("station_id", "bigint"),
    ("station_business_key", "string"),
    ("station_name", "string"),
    ("lat", "double"),
    ("lng", "double"),
]
DIM_TIME = [
    ("time_id", "bigint"),
    ("date", "date"),
    ("day", "int"),
    ("month", "int"),
    ("year", "int"),
    ("weekday", "int"),
    ("is_national_holiday", "int"),
    ("is_new_york_holiday", "int"),
    ("is_weekend", "int"),
    ("season", "string"),
]
DIM_WEATHER = [
    ("weather_id", "bigint"),
    ("date", "date"),
    ("weather_code", "float"),
    ("temperature_mean", "float"),
    ("temperature_max", "float"),
    ("temperature_min", "float"),
    ("rain_sum", "float"),
    ("snowfall_sum", "float"),
    ("precipitation_hours", "float"),
    ("wind_speed_10m_max", "float"),
    ("shortwave_radiation_sum", "float"),
]
FACT_BIKE_RIDE = [
    ("ride_id", "string"),
    ("start_date_id", "bigint"),
    ("end_station_id", "bigint"),
    ("user_type_id", "bigint"),
    ("bike_type_id", "bigint"),
    ("weather_id", "bigint"),
    ("trip_minutes", "bigint"),
    ("started_at", "timestamp_ntz"),
    ("ended_at", "timestamp_ntz"),
]


def names(fields) -> list[str]:
    """Column names of a field list."""
    return [name for name, _ in fields]


def conform(df: DataFrame, fields) -> DataFrame:
    """Select ``fields`` in order, casting each to its declared type."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields])


def ddl(fields) -> str:
    """DDL schema string of a field list, for readers and ``from_csv``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields)
