"""Questions about rides between stations: busy pairs, and stations as they were on the ride's day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.columns import haversine_km
from ridemart.operators.incremental import number_versions
from ridemart.plans.replay import STATION_ATTRIBUTES, daily_stations
from ridemart.plans.star import Star, star_sql
from ridemart.plans.warehouse import warehouse_star


def distance_between_ends() -> Column:
    return haversine_km(F.col("end_lat"), F.col("end_lng"), F.col("start_lat"), F.col("start_lng"))


def station_pair_rides(star: Star) -> DataFrame:
    """Rides of every ordered pair of stations: rider mix, mean whole minutes and distance.

    Rides are reduced to pairs before the stations' positions are looked up.
    """
    pairs = star.silver_trips.groupBy("start_station_business_key", "end_station_business_key").agg(
        F.count("*").alias("rides"),
        F.count_if(F.col("user_type") == "member").alias("member_rides"),
        F.count_if(F.col("user_type") == "casual").alias("casual_rides"),
        F.avg("trip_minutes").alias("avg_trip_minutes"),
    )
    for end in ("start", "end"):
        places = star.dim_station.select("station_business_key", "lat", "lng")
        pairs = pairs.join(places.toDF(f"{end}_station_business_key", f"{end}_lat", f"{end}_lng"), f"{end}_station_business_key")
    return pairs.select(
        "start_station_business_key",
        "end_station_business_key",
        "rides",
        "member_rides",
        "casual_rides",
        "avg_trip_minutes",
        distance_between_ends().alias("distance_km"),
    )


def station_pair_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides between every pair of stations of the warehouse."""
    return station_pair_rides(warehouse_star(spark, data_dir))


_DISTANCE_SQL = """2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(e.lat - s.lat) / 2), 2)
    + cos(radians(s.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lng - s.lng) / 2), 2)))) AS distance_km"""

STATION_PAIR_RIDES_SQL = star_sql(
    f"""SELECT start_station_business_key, end_station_business_key, count(*) AS rides,
    count(*) FILTER (WHERE user_type = 'member') AS member_rides, count(*) FILTER (WHERE user_type = 'casual') AS casual_rides,
    avg(trip_minutes) AS avg_trip_minutes, {_DISTANCE_SQL}
FROM silver_trips JOIN dim_station s ON s.station_business_key = start_station_business_key
JOIN dim_station e ON e.station_business_key = end_station_business_key
GROUP BY start_station_business_key, end_station_business_key, s.lat, s.lng, e.lat, e.lng"""
)


def ride_station_versions(trips: DataFrame) -> DataFrame:
    """Every clean ride with the versions of its start and end station that held on its day.

    A ride is itself an observation of both stations on that day, so versions are looked up by
    (station, day), which spreads a busy station's rides and needs no search through date ranges.
    """
    days = number_versions(daily_stations(trips), "station_business_key", "ride_date", STATION_ATTRIBUTES)
    days = days.select("station_business_key", "ride_date", "version", *STATION_ATTRIBUTES)
    rides = trips.select("ride_id", "ride_date", "start_station_business_key", "end_station_business_key")
    for end in ("start", "end"):
        key = f"{end}_station_business_key"
        names = [key, "ride_date", f"{end}_version", f"{end}_station_name", f"{end}_lat", f"{end}_lng"]
        rides = rides.join(days.toDF(*names), [key, "ride_date"])
    return rides.select(
        "ride_id",
        "ride_date",
        "start_station_business_key",
        "start_version",
        "start_station_name",
        "end_station_business_key",
        "end_version",
        "end_station_name",
        distance_between_ends().alias("distance_km"),
    )


def ride_station_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's clean rides linked to their stations as they were."""
    return ride_station_versions(warehouse_star(spark, data_dir).silver_trips)
