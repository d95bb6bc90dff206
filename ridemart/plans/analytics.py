"""Questions asked of the star: demand, duration and distance by weather, calendar, rider and station.

Each question is a ``Star -> DataFrame`` function.  Rides meet their dimensions through
size-checked broadcast joins, so the ride-grain side is never shuffled for a join; the only
shuffle is the final aggregation, which combines partial aggregates map-side (a hot station,
rider type or weather day is reduced before it moves).  End-station distances are computed
once per station on the dimension instead of once per ride.

The ``*_job`` functions take ``(spark, data_dir)``: they open (or refresh) the warehouse for the
input tables in ``data_dir`` and answer the question over it.  The ``*_SQL`` constants restate
each question in DuckDB SQL over the raw input tables and serve as its test.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.functions.columns import (
    ORIGIN,
    day_type,
    elapsed_minutes,
    haversine_km,
    season_label,
    yyyymm,
)
from ridemart.operators.relational import join_dimension
from ridemart.plans.star import STAR_CTE, Star, star_sql, station_observations
from ridemart.plans.warehouse import warehouse_star
from ridemart.schemas import SILVER_WEATHER


def on_star(question: Callable[[Star], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a question over the star into a job over the input tables in ``data_dir``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return question(warehouse_star(spark, data_dir))

    job.__name__ = f"{question.__name__}_job"
    job.__doc__ = question.__doc__
    return job


# --- shared building blocks -------------------------------------------------------------------


def station_distances(star: Star, origin=ORIGIN) -> DataFrame:
    """Each station's great-circle distance in km from ``origin``: one row per station."""
    return star.dim_station.select(
        "station_id", "station_business_key", haversine_km("lat", "lng", *origin).alias("distance_km")
    )


def rides_with_weather(star: Star) -> DataFrame:
    """Fact rows that have a weather day, with that day's measures (rides without weather drop)."""
    return join_dimension(star.fact_bike_ride.where(F.col("weather_id").isNotNull()), star.dim_weather, "weather_id")


def rides_with_distance(star: Star, origin=ORIGIN) -> DataFrame:
    """Fact rows with the distance from ``origin`` to their end station's dimension position."""
    dist = station_distances(star, origin).select(F.col("station_id").alias("end_station_id"), "distance_km")
    return join_dimension(star.fact_bike_ride, dist, "end_station_id")


def with_user_type_name(rides: DataFrame, star: Star) -> DataFrame:
    return join_dimension(rides, star.dim_user_type, "user_type_id")


def with_calendar(rides: DataFrame, star: Star) -> DataFrame:
    cal = star.dim_time.withColumnRenamed("time_id", "start_date_id")
    return join_dimension(rides, cal, "start_date_id")


def duration_minutes() -> F.Column:
    """Fractional ride duration in minutes from the fact's timestamps."""
    return elapsed_minutes("started_at", "ended_at")


_RIDES_WEATHER_FROM = "FROM fact_bike_ride f JOIN dim_weather w ON w.weather_id = f.weather_id"
_DISTANCE_SQL = (
    "2 * 6371 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(40.750585)) / 2), 2)"
    " + cos(radians(40.750585)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(-73.994685)) / 2), 2))))"
)
_FRACTIONAL_MINUTES_SQL = "(epoch_ms(f.ended_at) - epoch_ms(f.started_at)) / 60000.0"


# --- rides by weather ---------------------------------------------------------------------------


def rides_by_temperature(star: Star) -> DataFrame:
    """Ride counts per (maximum, minimum) temperature reading of the ride's day.

    Only rides with weather count; equal readings on different days share a row, NaN is one value.
    """
    return (
        rides_with_weather(star)
        .groupBy("temperature_max", "temperature_min")
        .agg(F.count("*").alias("ride_count"))
        .orderBy("temperature_max", "temperature_min")
    )


RIDES_BY_TEMPERATURE_SQL = star_sql(
    "SELECT w.temperature_max, w.temperature_min, count(*) AS ride_count "
    + _RIDES_WEATHER_FROM
    + " GROUP BY ALL ORDER BY 1, 2"
)


def rides_by_rain(star: Star) -> DataFrame:
    """Ride counts per exact rain total of the ride's day (rides with weather only)."""
    return rides_with_weather(star).groupBy("rain_sum").agg(F.count("*").alias("ride_count")).orderBy("rain_sum")


RIDES_BY_RAIN_SQL = star_sql("SELECT w.rain_sum, count(*) AS ride_count " + _RIDES_WEATHER_FROM + " GROUP BY ALL ORDER BY 1")


def rides_by_snowfall(star: Star) -> DataFrame:
    """Ride counts per exact snowfall total of the ride's day (rides with weather only)."""
    return (
        rides_with_weather(star).groupBy("snowfall_sum").agg(F.count("*").alias("ride_count")).orderBy("snowfall_sum")
    )


RIDES_BY_SNOWFALL_SQL = star_sql(
    "SELECT w.snowfall_sum, count(*) AS ride_count " + _RIDES_WEATHER_FROM + " GROUP BY ALL ORDER BY 1"
)


def rides_by_user_weather(star: Star) -> DataFrame:
    """Ride counts per rider type and the day's rain, snowfall and maximum temperature."""
    rides = with_user_type_name(rides_with_weather(star), star)
    return (
        rides.groupBy("user_type_name", "rain_sum", "snowfall_sum", "temperature_max")
        .agg(F.count("*").alias("ride_count"))
        .orderBy("rain_sum", "snowfall_sum", "temperature_max", "user_type_name")
    )


RIDES_BY_USER_WEATHER_SQL = star_sql(
    "SELECT u.user_type_name, w.rain_sum, w.snowfall_sum, w.temperature_max, count(*) AS ride_count "
    + _RIDES_WEATHER_FROM
    + " JOIN dim_user_type u ON u.user_type_id = f.user_type_id GROUP BY ALL ORDER BY 2, 3, 4, 1"
)


def rides_by_weather_code(star: Star) -> DataFrame:
    """Ride count and mean whole trip minutes per daily weather code."""
    return (
        rides_with_weather(star)
        .groupBy("weather_code")
        .agg(F.count("*").alias("ride_count"), F.avg("trip_minutes").alias("avg_trip_minutes"))
        .orderBy("weather_code")
    )


RIDES_BY_WEATHER_CODE_SQL = star_sql(
    "SELECT w.weather_code, count(*) AS ride_count, avg(f.trip_minutes) AS avg_trip_minutes "
    + _RIDES_WEATHER_FROM
    + " GROUP BY ALL ORDER BY 1"
)


def duration_by_weather(star: Star) -> DataFrame:
    """Mean fractional duration by the day's maximum temperature, rain and snowfall."""
    return (
        rides_with_weather(star)
        .groupBy("temperature_max", "rain_sum", "snowfall_sum")
        .agg(F.avg(duration_minutes()).alias("avg_trip_duration_minutes"))
        .orderBy("temperature_max", "rain_sum", "snowfall_sum")
    )


DURATION_BY_WEATHER_SQL = star_sql(
    "SELECT w.temperature_max, w.rain_sum, w.snowfall_sum, avg("
    + _FRACTIONAL_MINUTES_SQL
    + ") AS avg_trip_duration_minutes "
    + _RIDES_WEATHER_FROM
    + " GROUP BY ALL ORDER BY 1, 2, 3"
)


def distance_by_weather(star: Star, origin=ORIGIN) -> DataFrame:
    """Mean end-station distance by the day's maximum temperature, rain, snowfall and wind."""
    dist = station_distances(star, origin).select(F.col("station_id").alias("end_station_id"), "distance_km")
    rides = join_dimension(rides_with_weather(star), dist, "end_station_id")
    return (
        rides.groupBy("temperature_max", "rain_sum", "snowfall_sum", "wind_speed_10m_max")
        .agg(F.avg("distance_km").alias("avg_distance_km"))
        .orderBy("temperature_max", "rain_sum", "snowfall_sum", "wind_speed_10m_max")
    )


DISTANCE_BY_WEATHER_SQL = star_sql(
    "SELECT w.temperature_max, w.rain_sum, w.snowfall_sum, w.wind_speed_10m_max, avg("
    + _DISTANCE_SQL
    + ") AS avg_distance_km "
    + _RIDES_WEATHER_FROM
    + " JOIN dim_station s ON s.station_id = f.end_station_id GROUP BY ALL ORDER BY 1, 2, 3, 4"
)


# --- rides by rider -----------------------------------------------------------------------------


def duration_by_user(star: Star) -> DataFrame:
    """Mean whole-minute duration per rider type, over every fact row."""
    return (
        with_user_type_name(star.fact_bike_ride, star)
        .groupBy("user_type_name")
        .agg(F.avg("trip_minutes").alias("avg_trip_minutes"))
        .orderBy("user_type_name")
    )


DURATION_BY_USER_SQL = star_sql(
    "SELECT u.user_type_name, avg(f.trip_minutes) AS avg_trip_minutes FROM fact_bike_ride f "
    "JOIN dim_user_type u ON u.user_type_id = f.user_type_id GROUP BY ALL ORDER BY 1"
)


def distance_by_user(star: Star, origin=ORIGIN) -> DataFrame:
    """Mean distance from ``origin`` to the end station's dimension position, per rider type."""
    return (
        with_user_type_name(rides_with_distance(star, origin), star)
        .groupBy("user_type_name")
        .agg(F.avg("distance_km").alias("avg_distance_km"))
        .orderBy("user_type_name")
    )


DISTANCE_BY_USER_SQL = star_sql(
    "SELECT u.user_type_name, avg("
    + _DISTANCE_SQL
    + ") AS avg_distance_km FROM fact_bike_ride f JOIN dim_user_type u ON u.user_type_id = f.user_type_id "
    "JOIN dim_station s ON s.station_id = f.end_station_id GROUP BY ALL ORDER BY 1"
)


# --- rides by calendar --------------------------------------------------------------------------


def usage_by_weekday(star: Star) -> DataFrame:
    """Ride count and mean fractional duration per ISO weekday."""
    return (
        with_calendar(star.fact_bike_ride, star)
        .groupBy("weekday")
        .agg(F.count("*").alias("ride_count"), F.avg(duration_minutes()).alias("avg_trip_duration_minutes"))
        .orderBy("weekday")
    )


USAGE_BY_WEEKDAY_SQL = star_sql(
    "SELECT t.weekday, count(*) AS ride_count, avg("
    + _FRACTIONAL_MINUTES_SQL
    + ") AS avg_trip_duration_minutes FROM fact_bike_ride f JOIN dim_time t ON t.time_id = f.start_date_id "
    "GROUP BY ALL ORDER BY 1"
)


def rides_by_holiday_user(star: Star) -> DataFrame:
    """Ride counts on national holidays versus all other days, per rider type id."""
    return (
        with_calendar(star.fact_bike_ride, star)
        .groupBy("is_national_holiday", "user_type_id")
        .agg(F.count("*").alias("ride_count"))
        .orderBy("is_national_holiday", "user_type_id")
    )


RIDES_BY_HOLIDAY_USER_SQL = star_sql(
    "SELECT t.is_national_holiday, f.user_type_id, count(*) AS ride_count FROM fact_bike_ride f "
    "JOIN dim_time t ON t.time_id = f.start_date_id GROUP BY ALL ORDER BY 1, 2"
)


def seasonal_summary(star: Star, origin=ORIGIN) -> DataFrame:
    """Ride count, mean fractional duration and mean end-station distance for Winter, Summer, Other."""
    return (
        rides_with_distance(star, origin)
        .groupBy(season_label(F.to_date("started_at")).alias("season_label"))
        .agg(
            F.count("*").alias("ride_count"),
            F.avg(duration_minutes()).alias("avg_trip_duration_minutes"),
            F.avg("distance_km").alias("avg_distance_km"),
        )
        .orderBy("season_label")
    )


SEASONAL_SUMMARY_SQL = star_sql(
    "SELECT CASE WHEN month(f.started_at) IN (12, 1, 2) THEN 'Winter' WHEN month(f.started_at) IN (6, 7, 8) "
    "THEN 'Summer' ELSE 'Other' END AS season_label, count(*) AS ride_count, avg("
    + _FRACTIONAL_MINUTES_SQL
    + ") AS avg_trip_duration_minutes, avg("
    + _DISTANCE_SQL
    + ") AS avg_distance_km FROM fact_bike_ride f JOIN dim_station s ON s.station_id = f.end_station_id "
    "GROUP BY ALL ORDER BY 1"
)


def _day_kind() -> F.Column:
    return (
        F.when(F.col("is_national_holiday") == 1, F.lit("national_holiday"))
        .when(F.col("is_new_york_holiday") == 1, F.lit("new_york_holiday"))
        .when(F.col("is_weekend") == 1, F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )


def holiday_effect_by_user(star: Star) -> DataFrame:
    """Ride count and mean whole minutes by kind of day (holiday, weekend, weekday) and rider type."""
    rides = with_user_type_name(with_calendar(star.fact_bike_ride, star), star)
    return (
        rides.groupBy(_day_kind().alias("day_kind"), "user_type_name")
        .agg(F.count("*").alias("ride_count"), F.avg("trip_minutes").alias("avg_trip_minutes"))
        .orderBy("day_kind", "user_type_name")
    )


HOLIDAY_EFFECT_BY_USER_SQL = star_sql(
    "SELECT CASE WHEN t.is_national_holiday = 1 THEN 'national_holiday' WHEN t.is_new_york_holiday = 1 "
    "THEN 'new_york_holiday' WHEN t.is_weekend = 1 THEN 'weekend' ELSE 'weekday' END AS day_kind, "
    "u.user_type_name, count(*) AS ride_count, avg(f.trip_minutes) AS avg_trip_minutes FROM fact_bike_ride f "
    "JOIN dim_time t ON t.time_id = f.start_date_id JOIN dim_user_type u ON u.user_type_id = f.user_type_id "
    "GROUP BY ALL ORDER BY 1, 2"
)


def hourly_profile(star: Star) -> DataFrame:
    """Ride counts by wall-clock start hour, weekday or weekend, and rider type."""
    rides = with_user_type_name(with_calendar(star.fact_bike_ride, star), star)
    return (
        rides.groupBy(
            F.hour("started_at").cast("int").alias("start_hour"), day_type("is_weekend").alias("day_type"), "user_type_name"
        )
        .agg(F.count("*").alias("ride_count"))
        .orderBy("start_hour", "day_type", "user_type_name")
    )


HOURLY_PROFILE_SQL = star_sql(
    "SELECT CAST(hour(f.started_at) AS INTEGER) AS start_hour, CASE WHEN t.is_weekend = 1 THEN 'Weekend' "
    "ELSE 'Weekday' END AS day_type, u.user_type_name, count(*) AS ride_count FROM fact_bike_ride f "
    "JOIN dim_time t ON t.time_id = f.start_date_id JOIN dim_user_type u ON u.user_type_id = f.user_type_id "
    "GROUP BY ALL ORDER BY 1, 2, 3"
)


# --- daily and monthly indicators ---------------------------------------------------------------


def member_counts() -> list[F.Column]:
    return [
        F.count("*").alias("total_rides"),
        F.count_if(F.col("user_type") == "member").alias("member_rides"),
        F.count_if(F.col("user_type") == "casual").alias("casual_rides"),
    ]


def member_share(member: str, casual: str) -> F.Column:
    return F.try_divide(F.col(member).cast("double"), F.nullif(F.col(member) + F.col(casual), F.lit(0)))


def daily_kpis(star: Star, origin=ORIGIN) -> DataFrame:
    """Per ride date: member and casual counts, member share, mean minutes and mean distance."""
    dist = station_distances(star, origin).select(
        F.col("station_business_key").alias("end_station_business_key"), "distance_km"
    )
    rides = join_dimension(star.silver_trips, dist, "end_station_business_key", "left")
    return (
        rides.groupBy("ride_date")
        .agg(*member_counts(), F.avg("trip_minutes").alias("avg_trip_minutes"), F.avg("distance_km").alias("avg_distance_km"))
        .select(
            "ride_date",
            "total_rides",
            "member_rides",
            "casual_rides",
            member_share("member_rides", "casual_rides").alias("member_ratio"),
            "avg_trip_minutes",
            "avg_distance_km",
        )
        .orderBy("ride_date")
    )


DAILY_KPIS_SQL = star_sql(
    "SELECT ride_date, count(*) AS total_rides, count(*) FILTER (WHERE user_type = 'member') AS member_rides, "
    "count(*) FILTER (WHERE user_type = 'casual') AS casual_rides, "
    "CAST(member_rides AS DOUBLE) / nullif(member_rides + casual_rides, 0) AS member_ratio, "
    "avg(trip_minutes) AS avg_trip_minutes, avg("
    + _DISTANCE_SQL
    + ") AS avg_distance_km FROM silver_trips t LEFT JOIN dim_station s "
    "ON s.station_business_key = t.end_station_business_key GROUP BY ride_date ORDER BY 1"
)


def monthly_user_mix(star: Star) -> DataFrame:
    """Per ride month (yyyymm): member, casual and other rides and the member share."""
    counts = star.silver_trips.groupBy(yyyymm("ride_date").alias("yyyymm")).agg(*member_counts())
    return counts.select(
        "yyyymm",
        "member_rides",
        "casual_rides",
        (F.col("total_rides") - F.col("member_rides") - F.col("casual_rides")).alias("other_rides"),
        member_share("member_rides", "casual_rides").alias("member_share"),
    ).orderBy("yyyymm")


MONTHLY_USER_MIX_SQL = star_sql(
    "SELECT CAST(year(ride_date) * 100 + month(ride_date) AS INTEGER) AS yyyymm, "
    "count(*) FILTER (WHERE user_type = 'member') AS member_rides, "
    "count(*) FILTER (WHERE user_type = 'casual') AS casual_rides, "
    "count(*) - member_rides - casual_rides AS other_rides, "
    "CAST(member_rides AS DOUBLE) / nullif(member_rides + casual_rides, 0) AS member_share "
    "FROM silver_trips GROUP BY 1 ORDER BY 1"
)


def ride_date_bounds(star: Star):
    """Least and greatest ride date of the clean rides (one small aggregate row)."""
    row = star.silver_trips.agg(F.min("ride_date").alias("lo"), F.max("ride_date").alias("hi")).first()
    return row["lo"], row["hi"]


def weather_days_in_ride_span(star: Star) -> DataFrame:
    """Weather days between the first and last ride date, each with its ride count (0 if none)."""
    lo, hi = ride_date_bounds(star)
    days = star.silver_weather.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    daily = star.silver_trips.groupBy(F.col("ride_date").alias("date")).agg(F.count("*").alias("rides"))
    return days.join(daily, "date", "left").withColumn("rides", F.coalesce("rides", F.lit(0)).cast("bigint"))


def _per_day_average(days: DataFrame, label: F.Column, name: str) -> DataFrame:
    return (
        days.groupBy(label.alias(name))
        .agg(F.count("*").alias("days"), F.sum("rides").cast("bigint").alias("rides"))
        .withColumn("avg_daily_rides", F.col("rides") / F.col("days"))
        .orderBy(name)
    )


def rain_bucket(rain: F.Column) -> F.Column:
    """Rain class of a daily total in mm: dry, light (to 2.5), moderate (to 10), heavy, unknown."""
    return (
        F.when(F.isnan(rain), F.lit("unknown"))
        .when(rain == 0, F.lit("dry"))
        .when(rain <= 2.5, F.lit("light"))
        .when(rain <= 10, F.lit("moderate"))
        .otherwise(F.lit("heavy"))
    )


def rain_bucket_daily_rides(star: Star) -> DataFrame:
    """Average rides per day for dry, light, moderate and heavy rain days (ride-less days count 0)."""
    return _per_day_average(weather_days_in_ride_span(star), rain_bucket(F.col("rain_sum")), "rain_bucket")


_DAYS_IN_SPAN_SQL = (
    "days AS (SELECT w.*, coalesce(r.rides, 0) AS rides FROM silver_weather w "
    "LEFT JOIN (SELECT ride_date, count(*) AS rides FROM silver_trips GROUP BY 1) r ON r.ride_date = w.date "
    "WHERE w.date BETWEEN (SELECT min(ride_date) FROM silver_trips) AND (SELECT max(ride_date) FROM silver_trips))"
)

RAIN_BUCKET_DAILY_RIDES_SQL = (
    "WITH "
    + STAR_CTE
    + ", "
    + _DAYS_IN_SPAN_SQL
    + "\nSELECT CASE WHEN NOT isfinite(rain_sum) THEN 'unknown' WHEN rain_sum = 0 THEN 'dry' "
    "WHEN rain_sum <= 2.5 THEN 'light' WHEN rain_sum <= 10 THEN 'moderate' ELSE 'heavy' END AS rain_bucket, "
    "count(*) AS days, CAST(sum(rides) AS BIGINT) AS rides, sum(rides) / count(*) AS avg_daily_rides "
    "FROM days GROUP BY 1 ORDER BY 1"
)


def temperature_band_daily_rides(star: Star) -> DataFrame:
    """Average rides per day by 5 degree band of the day's maximum temperature (NaN band NULL)."""
    t = F.col("temperature_max").cast("double")
    band = F.when(F.isnan(t), F.lit(None)).otherwise((F.floor(t / 5) * 5).cast("int"))
    return _per_day_average(weather_days_in_ride_span(star), band, "band_start")


TEMPERATURE_BAND_DAILY_RIDES_SQL = (
    "WITH "
    + STAR_CTE
    + ", "
    + _DAYS_IN_SPAN_SQL
    + "\nSELECT CASE WHEN isfinite(temperature_max) THEN CAST(floor(CAST(temperature_max AS DOUBLE) / 5) * 5 AS INTEGER) "
    "END AS band_start, count(*) AS days, CAST(sum(rides) AS BIGINT) AS rides, sum(rides) / count(*) AS avg_daily_rides "
    "FROM days GROUP BY 1 ORDER BY 1"
)


# Rank error of the approximate percentiles: 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def trip_minutes_quantiles(star: Star) -> DataFrame:
    """Approximate median, 90th and 99th percentile of whole trip minutes per rider type.

    The quantile sketch merges partial sketches, so even a rider type holding most rides is
    summarised without gathering its rows in one place.
    """
    q = F.percentile_approx("trip_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        star.silver_trips.groupBy("user_type")
        .agg(F.count("*").alias("rides"), q.alias("_q"))
        .select(
            "user_type",
            "rides",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
        .orderBy("user_type")
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def daily_active_stations_approx(star: Star) -> DataFrame:
    """Approximate number of distinct start stations used per ride date."""
    return (
        star.silver_trips.groupBy("ride_date")
        .agg(F.approx_count_distinct("start_station_business_key", DISTINCT_RSD).cast("double").alias("active_stations_est"))
        .orderBy("ride_date")
    )


# --- stations -----------------------------------------------------------------------------------


def station_daily_departures(star: Star) -> DataFrame:
    """Departures per start station and ride date, for every station."""
    return (
        star.silver_trips.groupBy(F.col("start_station_business_key").alias("station_business_key"), "ride_date")
        .agg(F.count("*").alias("departures"))
        .orderBy("station_business_key", "ride_date")
    )


STATION_DAILY_DEPARTURES_SQL = star_sql(
    "SELECT start_station_business_key AS station_business_key, ride_date, count(*) AS departures "
    "FROM silver_trips GROUP BY ALL ORDER BY 1, 2"
)


def station_daily_flow(star: Star) -> DataFrame:
    """Departures, arrivals and net flow (arrivals - departures) per station and ride date.

    Each ride is read once and emits one departure and one arrival event.
    """
    events = star.silver_trips.select(
        "ride_date",
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_business_key").alias("station_business_key"),
                    F.lit(1).alias("d"),
                    F.lit(0).alias("a"),
                ),
                F.struct(
                    F.col("end_station_business_key").alias("station_business_key"),
                    F.lit(0).alias("d"),
                    F.lit(1).alias("a"),
                ),
            )
        ),
    )
    return (
        events.groupBy("station_business_key", "ride_date")
        .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .orderBy("station_business_key", "ride_date")
    )


STATION_DAILY_FLOW_SQL = star_sql(
    "SELECT station_business_key, ride_date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals, "
    "CAST(sum(a) - sum(d) AS BIGINT) AS net_flow FROM ("
    "SELECT start_station_business_key AS station_business_key, ride_date, 1 AS d, 0 AS a FROM silver_trips "
    "UNION ALL SELECT end_station_business_key, ride_date, 0, 1 FROM silver_trips) GROUP BY ALL ORDER BY 1, 2"
)


def station_name_conflicts(star: Star) -> DataFrame:
    """Station keys observed under more than one name, with name and position counts and span."""
    obs = station_observations(star.silver_trips)
    return (
        obs.groupBy("station_business_key")
        .agg(
            F.count_distinct("station_name").alias("names"),
            F.count_distinct(F.struct("lat", "lng")).alias("positions"),
            F.min("ride_date").alias("first_seen"),
            F.max("ride_date").alias("last_seen"),
        )
        .where(F.col("names") > 1)
        .orderBy("station_business_key")
    )


STATION_NAME_CONFLICTS_SQL = star_sql(
    "SELECT station_business_key, count(DISTINCT station_name) AS names, count(DISTINCT (lat, lng)) AS positions, "
    "min(ride_date) AS first_seen, max(ride_date) AS last_seen FROM station_observations "
    "GROUP BY 1 HAVING count(DISTINCT station_name) > 1 ORDER BY 1"
)


# --- coverage -----------------------------------------------------------------------------------


def _rides_per_date(star: Star) -> DataFrame:
    return star.silver_trips.groupBy("ride_date").agg(F.count("*").alias("rides"))


def weather_coverage_gaps(star: Star) -> DataFrame:
    """Ride dates with no weather row, or with a NaN in any of the day's measures."""
    measures = [name for name, _ in SILVER_WEATHER if name != "date"]
    any_nan = F.lit(False)
    for m in measures:
        any_nan = any_nan | F.isnan(m)
    weather = star.silver_weather.select(F.col("date").alias("ride_date"), any_nan.alias("_nan"), F.lit(True).alias("_has"))
    joined = join_dimension(_rides_per_date(star), weather, "ride_date", "left")
    kind = F.when(F.col("_has").isNull(), F.lit("no_weather_row")).when(F.col("_nan"), F.lit("missing_measure"))
    return (
        joined.select("ride_date", kind.alias("gap_kind"), "rides")
        .where(F.col("gap_kind").isNotNull())
        .orderBy("ride_date")
    )


WEATHER_COVERAGE_GAPS_SQL = star_sql(
    "SELECT r.ride_date, CASE WHEN w.date IS NULL THEN 'no_weather_row' ELSE 'missing_measure' END AS gap_kind, r.rides "
    "FROM (SELECT ride_date, count(*) AS rides FROM silver_trips GROUP BY 1) r "
    "LEFT JOIN silver_weather w ON w.date = r.ride_date "
    "WHERE w.date IS NULL OR NOT (isfinite(w.temperature_max) AND isfinite(w.temperature_min) "
    "AND isfinite(w.temperature_mean) AND isfinite(w.rain_sum) AND isfinite(w.snowfall_sum) "
    "AND isfinite(w.precipitation_hours) AND isfinite(w.wind_speed_10m_max) "
    "AND isfinite(w.shortwave_radiation_sum) AND isfinite(w.weather_code)) ORDER BY 1"
)


def calendar_coverage_gaps(star: Star) -> DataFrame:
    """Ride dates the loaded holiday calendar does not cover, with their ride counts."""
    covered = star.silver_holidays.select(F.col("date").alias("ride_date"))
    return join_dimension(_rides_per_date(star), covered, "ride_date", "left_anti").orderBy("ride_date")


CALENDAR_COVERAGE_GAPS_SQL = star_sql(
    "SELECT ride_date, count(*) AS rides FROM silver_trips WHERE ride_date NOT IN (SELECT date FROM holiday_loads) "
    "GROUP BY 1 ORDER BY 1"
)


def high_water_marks(star: Star) -> DataFrame:
    """Marks incremental refreshes compare new rows against; 1900-01-01 for an empty table."""
    default = F.lit("1900-01-01").cast("date")
    fact_dates = with_calendar(star.fact_bike_ride.select("start_date_id"), star)
    parts = [
        star.silver_trips.agg(F.lit("silver_trips").alias("table_name"), F.coalesce(F.max("ride_date"), default).alias("mark")),
        star.silver_weather.agg(F.lit("silver_weather").alias("table_name"), F.coalesce(F.max("date"), default).alias("mark")),
        fact_dates.agg(F.lit("fact_bike_ride").alias("table_name"), F.coalesce(F.max("date"), default).alias("mark")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


HIGH_WATER_MARKS_SQL = star_sql(
    "SELECT 'silver_trips' AS table_name, coalesce(max(ride_date), DATE '1900-01-01') AS mark FROM silver_trips "
    "UNION ALL SELECT 'silver_weather', coalesce(max(date), DATE '1900-01-01') FROM silver_weather "
    "UNION ALL SELECT 'fact_bike_ride', coalesce(max(t.date), DATE '1900-01-01') FROM fact_bike_ride f "
    "JOIN dim_time t ON t.time_id = f.start_date_id"
)


rides_by_temperature_job = on_star(rides_by_temperature)
rides_by_rain_job = on_star(rides_by_rain)
rides_by_snowfall_job = on_star(rides_by_snowfall)
rides_by_user_weather_job = on_star(rides_by_user_weather)
rides_by_weather_code_job = on_star(rides_by_weather_code)
duration_by_weather_job = on_star(duration_by_weather)
distance_by_weather_job = on_star(distance_by_weather)
duration_by_user_job = on_star(duration_by_user)
distance_by_user_job = on_star(distance_by_user)
usage_by_weekday_job = on_star(usage_by_weekday)
rides_by_holiday_user_job = on_star(rides_by_holiday_user)
seasonal_summary_job = on_star(seasonal_summary)
holiday_effect_by_user_job = on_star(holiday_effect_by_user)
hourly_profile_job = on_star(hourly_profile)
daily_kpis_job = on_star(daily_kpis)
monthly_user_mix_job = on_star(monthly_user_mix)
rain_bucket_daily_rides_job = on_star(rain_bucket_daily_rides)
temperature_band_daily_rides_job = on_star(temperature_band_daily_rides)
trip_minutes_quantiles_job = on_star(trip_minutes_quantiles)
daily_active_stations_approx_job = on_star(daily_active_stations_approx)
station_daily_departures_job = on_star(station_daily_departures)
station_daily_flow_job = on_star(station_daily_flow)
station_name_conflicts_job = on_star(station_name_conflicts)
weather_coverage_gaps_job = on_star(weather_coverage_gaps)
calendar_coverage_gaps_job = on_star(calendar_coverage_gaps)
high_water_marks_job = on_star(high_water_marks)


def station_rebalancing_needs(star: Star) -> DataFrame:
    """Per station and day: the bikes that must be docked at the start of the day so no departure
    finds the station empty, and the free docks needed so no arrival finds it full.

    Every clean ride departs its start station at ``started_at`` and arrives at its end station
    at ``ended_at``, each on its own calendar day.  Events are first summed per station and
    minute (partial aggregation, so a busy station is reduced map-side to at most 1440 rows a
    day); the running balance at the end of each minute then gives the deepest deficit
    (``bikes_needed``) and the highest surplus (``docks_needed``) of the day.
    """
    t = star.silver_trips.where(F.col("ended_at").isNotNull())
    events = t.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_business_key").alias("station_business_key"),
                    F.col("started_at").alias("event_at"),
                    F.lit(1).alias("d"),
                    F.lit(0).alias("a"),
                ),
                F.struct(
                    F.col("end_station_business_key").alias("station_business_key"),
                    F.col("ended_at").alias("event_at"),
                    F.lit(0).alias("d"),
                    F.lit(1).alias("a"),
                ),
            )
        )
    )
    minutes = events.groupBy(
        "station_business_key", F.to_date("event_at").alias("ride_date"), F.date_trunc("minute", "event_at").alias("minute")
    ).agg(F.sum("d").alias("d"), F.sum("a").alias("a"))
    by_minute = Window.partitionBy("station_business_key", "ride_date").orderBy("minute").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = minutes.withColumn("balance", F.sum(F.col("a") - F.col("d")).over(by_minute))
    return (
        running.groupBy("station_business_key", "ride_date")
        .agg(
            F.sum("d").cast("bigint").alias("departures"),
            F.sum("a").cast("bigint").alias("arrivals"),
            F.greatest(F.lit(0), -F.min("balance")).cast("bigint").alias("bikes_needed"),
            F.greatest(F.lit(0), F.max("balance")).cast("bigint").alias("docks_needed"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .select("station_business_key", "ride_date", "departures", "arrivals", "net_flow", "bikes_needed", "docks_needed")
        .orderBy("station_business_key", "ride_date")
    )


STATION_REBALANCING_NEEDS_SQL = star_sql(
    "SELECT station_business_key, ride_date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals, "
    "CAST(sum(a) - sum(d) AS BIGINT) AS net_flow, CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed, "
    "CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed FROM ("
    "SELECT *, sum(a - d) OVER (PARTITION BY station_business_key, ride_date ORDER BY minute "
    "ROWS UNBOUNDED PRECEDING) AS balance FROM ("
    "SELECT station_business_key, CAST(event_at AS DATE) AS ride_date, date_trunc('minute', event_at) AS minute, "
    "sum(d) AS d, sum(a) AS a FROM ("
    "SELECT start_station_business_key AS station_business_key, started_at AS event_at, 1 AS d, 0 AS a FROM silver_trips "
    "UNION ALL SELECT end_station_business_key, ended_at, 0, 1 FROM silver_trips) GROUP BY ALL)) "
    "GROUP BY ALL ORDER BY 1, 2"
)

station_rebalancing_needs_job = on_star(station_rebalancing_needs)
