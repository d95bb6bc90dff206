"""Silver models: one clean row per ride, per weather day and per calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions.columns import BBOX, BoundingBox, season, trip_minutes, weekend_flag, yyyymm
from ridemart.operators.cleaning import valid_rides
from ridemart.operators.relational import latest_per_key, latest_per_key_by_part, merge_flags
from ridemart.schemas import SILVER_HOLIDAYS, SILVER_TRIPS, SILVER_WEATHER, conform
from ridemart.sources.weather import unpack_weather

# Newest version of a ride wins; ties go to the greatest of these columns (NULLs lowest).  The
# remaining ride fields only make the choice deterministic between otherwise tied rows.
RIDE_VERSION_ORDER = ["_ingested_at", "ended_at", "end_station_id", "start_station_id", "load_id"]
RIDE_TIEBREAK = [
    "started_at",
    "end_station_name",
    "start_station_name",
    "end_lat",
    "end_lng",
    "start_lat",
    "start_lng",
    "member_casual",
    "bike_type",
    "source_file",
]


def ride_version_order(columns: list[str]) -> list[str]:
    """Version order of bronze ride rows, restricted to the columns present."""
    return [c for c in RIDE_VERSION_ORDER + RIDE_TIEBREAK if c in columns]


def shape_trips(rides: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project bronze ride rows to the silver layout with whole trip minutes and ride date.

    NULL station ids and labels become '' so every ride keeps a dimension key.  Columns named
    in ``keep`` are carried after the silver columns.
    """
    keep = keep or []
    shaped = rides.select(
        "ride_id",
        "started_at",
        "ended_at",
        F.coalesce("start_station_id", F.lit("")).alias("start_station_business_key"),
        "start_station_name",
        "start_lat",
        "start_lng",
        F.coalesce("end_station_id", F.lit("")).alias("end_station_business_key"),
        "end_station_name",
        "end_lat",
        "end_lng",
        F.coalesce("member_casual", F.lit("")).alias("user_type"),
        F.coalesce("bike_type", F.lit("")).alias("bike_type"),
        trip_minutes("started_at", "ended_at").alias("trip_minutes"),
        F.to_date("started_at").alias("ride_date"),
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
    )
    return conform(shaped, SILVER_TRIPS + [(f"_keep_{c}", dict(rides.dtypes)[c]) for c in keep]).withColumnsRenamed(
        {f"_keep_{c}": c for c in keep}
    )


def newest_valid_versions(ride_loads: DataFrame, bbox: BoundingBox = BBOX) -> DataFrame:
    """Valid bronze rows, newest loaded version per ride_id, all bronze columns kept.

    Validity is tested before the dedup, so an invalid newer version leaves the older valid one.
    """
    valid = valid_rides(ride_loads, bbox)
    return latest_per_key(valid, ["ride_id"], ride_version_order(valid.columns))


def newest_valid_versions_by_month(ride_loads: DataFrame, bbox: BoundingBox = BBOX) -> DataFrame:
    """``newest_valid_versions`` with the rides of a month lying together, for tables stored by month.

    They lie together by quarter of a month, so that a busy month isn't the work of one task.
    """
    valid = valid_rides(ride_loads, bbox)
    quarter = yyyymm("started_at") * 4 + F.floor((F.dayofmonth("started_at") - 1) / 8)
    newest = latest_per_key_by_part(valid.withColumn("_quarter", quarter), "ride_id", ride_version_order(valid.columns), "_quarter")
    return newest.drop("_quarter")


def silver_trips(ride_loads: DataFrame, bbox: BoundingBox = BBOX) -> DataFrame:
    """Clean ride table: valid rows only, newest loaded version per ride, minutes and date added."""
    return shape_trips(newest_valid_versions(ride_loads, bbox))


def silver_weather_from_days(days: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per date, the whole row of the newest response (greatest fetched_at, then fetch_id).

    Columns named in ``keep`` are carried after the silver columns.
    """
    keep = keep or []
    newest = latest_per_key(days, ["date"], ["fetched_at", "fetch_id"])
    renamed = newest.withColumnsRenamed(
        {
            "temperature_2m_max": "temperature_max",
            "temperature_2m_min": "temperature_min",
            "temperature_2m_mean": "temperature_mean",
        }
    )
    return conform(renamed, SILVER_WEATHER + [(c, dict(days.dtypes)[c]) for c in keep])


def silver_weather(weather_fetches: DataFrame) -> DataFrame:
    """One weather row per local date, taken from the newest response covering it."""
    return silver_weather_from_days(unpack_weather(weather_fetches))


def silver_holidays(holiday_loads: DataFrame) -> DataFrame:
    """One calendar row per date: flags merged across loads, weekend flag and season."""
    merged = merge_flags(holiday_loads, ["date"], ["is_national_holiday", "is_new_york_holiday"])
    out = merged.withColumn("is_weekend", weekend_flag("date")).withColumn("season", season("date"))
    return conform(out, SILVER_HOLIDAYS)


# DuckDB statements of the silver models over views named after the input tables.  They restate
# each model independently of the Spark code and serve as its test.  The *_CTE fragments are
# WITH-clause entries that later statements build on.
VALID_RIDES_CTE = """
valid_rides AS (
    SELECT * FROM ride_loads
    WHERE ride_id IS NOT NULL AND trim(ride_id) <> ''
      AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at
      AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
      AND isfinite(start_lat) AND isfinite(start_lng) AND isfinite(end_lat) AND isfinite(end_lng)
      AND start_lat BETWEEN 40.4 AND 41.0 AND end_lat BETWEEN 40.4 AND 41.0
      AND start_lng BETWEEN -74.3 AND -73.6 AND end_lng BETWEEN -74.3 AND -73.6
)"""

SILVER_TRIPS_CTE = (
    VALID_RIDES_CTE
    + """,
ranked_rides AS (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY _ingested_at DESC NULLS LAST, ended_at DESC NULLS LAST, end_station_id DESC NULLS LAST,
                 start_station_id DESC NULLS LAST, load_id DESC NULLS LAST, started_at DESC NULLS LAST,
                 end_station_name DESC NULLS LAST, start_station_name DESC NULLS LAST, end_lat DESC NULLS LAST,
                 end_lng DESC NULLS LAST, start_lat DESC NULLS LAST, start_lng DESC NULLS LAST,
                 member_casual DESC NULLS LAST, bike_type DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM valid_rides
),
silver_trips AS (
    SELECT ride_id, started_at, ended_at,
           coalesce(start_station_id, '') AS start_station_business_key, start_station_name, start_lat, start_lng,
           coalesce(end_station_id, '') AS end_station_business_key, end_station_name, end_lat, end_lng,
           coalesce(member_casual, '') AS user_type, coalesce(bike_type, '') AS bike_type,
           CAST(date_diff('minute', started_at, ended_at) AS BIGINT) AS trip_minutes,
           CAST(started_at AS DATE) AS ride_date
    FROM ranked_rides WHERE rn = 1
)"""
)

SILVER_TRIPS_SQL = "WITH " + SILVER_TRIPS_CTE + "\nSELECT * FROM silver_trips"

WEATHER_DAYS_CTE = """
weather_days AS (
    SELECT fetch_id, fetched_at,
           CAST(DATE '1970-01-01' + CAST(floor((time + i * interval_seconds + utc_offset_seconds) / 86400) AS INTEGER) AS DATE) AS date,
           weather_code[i + 1] AS weather_code, temperature_2m_mean[i + 1] AS temperature_2m_mean,
           temperature_2m_max[i + 1] AS temperature_2m_max, temperature_2m_min[i + 1] AS temperature_2m_min,
           rain_sum[i + 1] AS rain_sum, snowfall_sum[i + 1] AS snowfall_sum,
           precipitation_hours[i + 1] AS precipitation_hours, wind_speed_10m_max[i + 1] AS wind_speed_10m_max,
           shortwave_radiation_sum[i + 1] AS shortwave_radiation_sum
    FROM weather_fetches,
         LATERAL range(0, least(len(weather_code), len(temperature_2m_mean), len(temperature_2m_max),
                                len(temperature_2m_min), len(rain_sum), len(snowfall_sum), len(precipitation_hours),
                                len(wind_speed_10m_max), len(shortwave_radiation_sum))) AS t(i)
    WHERE i * interval_seconds < time_end - time
)"""

SILVER_WEATHER_CTE = (
    WEATHER_DAYS_CTE
    + """,
silver_weather AS (
    SELECT date, temperature_2m_max AS temperature_max, temperature_2m_min AS temperature_min,
           temperature_2m_mean AS temperature_mean, rain_sum, snowfall_sum, precipitation_hours,
           wind_speed_10m_max, shortwave_radiation_sum, weather_code
    FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM weather_days)
    WHERE rn = 1
)"""
)

SILVER_WEATHER_SQL = "WITH " + SILVER_WEATHER_CTE + "\nSELECT * FROM silver_weather"

SILVER_HOLIDAYS_CTE = """
silver_holidays AS (
    SELECT date,
           CAST(max(is_national_holiday) AS INTEGER) AS is_national_holiday,
           CAST(max(is_new_york_holiday) AS INTEGER) AS is_new_york_holiday,
           CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
           CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) IN (3, 4, 5) THEN 'spring'
                WHEN month(date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
    FROM holiday_loads GROUP BY date
)"""

SILVER_HOLIDAYS_SQL = "WITH " + SILVER_HOLIDAYS_CTE + "\nSELECT * FROM silver_holidays"


def silver_trips_job(spark, data_dir: str) -> DataFrame:
    """Clean ride table, as written by the warehouse refresh."""
    from ridemart.plans.warehouse import warehouse_star

    return warehouse_star(spark, data_dir).silver_trips


def silver_weather_job(spark, data_dir: str) -> DataFrame:
    """Per-date weather table, as written by the warehouse refresh."""
    from ridemart.plans.warehouse import warehouse_star

    return warehouse_star(spark, data_dir).silver_weather


def silver_holidays_job(spark, data_dir: str) -> DataFrame:
    """Per-date calendar table, replaced by every warehouse refresh."""
    from ridemart.plans.warehouse import warehouse_star

    return warehouse_star(spark, data_dir).silver_holidays
