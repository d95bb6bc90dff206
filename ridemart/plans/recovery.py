"""Finding the station of ride ends that came without a station id, by name and position."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.columns import haversine_km, yyyymm
from ridemart.operators.relational import join_dimension, stack_endpoints
from ridemart.plans.star import star_sql
from ridemart.plans.warehouse import PARTITION_COLUMN, SORT_KEYS, job_folder, warehouse_star
from ridemart.schemas import SILVER_TRIPS, names
from ridemart.sources.sinks import replace_table
from ridemart.sources.tables import RIDE_LOADS

ENDS = ("start", "end")


def plain_name(name: Column | str) -> Column:
    """A station name as it is compared: without outer spaces, in capitals (so that ß equals SS)."""
    return F.upper(F.trim(name))


def stations_by_name(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """For every plain name, the stations that any ride shows with it, with their own positions.

    Rides are reduced to distinct pairs of name and station before these are gathered.
    """
    seen = stack_endpoints(trips).where("station_business_key <> ''")
    pairs = seen.select(plain_name("station_name").alias("plain_name"), "station_business_key").distinct()
    placed = join_dimension(pairs, stations.select("station_business_key", "lat", "lng"), "station_business_key")
    return placed.groupBy("plain_name").agg(F.collect_list(F.struct("station_business_key", "lat", "lng")).alias("stations"))


def recover_station_ids(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """The clean rides with missing station ids filled in, and how each was found.

    A ride end without an id gets the nearest of the stations that share its name (ties: the least
    id) and keeps '' where there is none.  ``start_recovery`` and ``end_recovery`` hold the number of
    candidates, the id and its distance; they are NULL where the id was there.
    """
    known = stations_by_name(trips, stations)
    for end in ENDS:
        key, found = f"{end}_station_business_key", f"{end}_recovery"
        missing = F.col(key) == ""
        # Rides with an id look for no name, so they match nothing.
        asked = trips.withColumn("plain_name", F.when(missing, plain_name(f"{end}_station_name")))
        joined = join_dimension(asked, known, "plain_name", "left")
        lat, lng = F.col(f"{end}_lat"), F.col(f"{end}_lng")
        nearest = F.array_min(
            F.transform(
                "stations",
                lambda s: F.struct(haversine_km(s["lat"], s["lng"], lat, lng).alias("km"), s["station_business_key"].alias("id")),
            )
        )
        recovery = F.struct(
            F.coalesce(F.size("stations"), F.lit(0)).cast("bigint").alias("candidates"),
            nearest["id"].alias("station_business_key"),
            nearest["km"].alias("distance_km"),
        )
        trips = joined.withColumn(found, F.when(missing, recovery)).drop("plain_name", "stations")
    filled = {f"{e}_station_business_key": F.coalesce(f"{e}_recovery.station_business_key", f"{e}_station_business_key") for e in ENDS}
    return trips.withColumns(filled).select(*names(SILVER_TRIPS), *[f"{e}_recovery" for e in ENDS])


def station_id_recovery(spark: SparkSession, trips: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Write the clean ride table with recovered ids to ``path`` and list the ends that had none."""
    recovered = recover_station_ids(trips, stations).withColumn(PARTITION_COLUMN, yyyymm("ride_date"))
    replace_table(recovered, path, PARTITION_COLUMN, SORT_KEYS["silver_trips"])
    ends = F.array(
        *[F.struct(F.lit(e).alias("ride_end"), F.col(f"{e}_station_name").alias("station_name"), F.col(f"{e}_recovery").alias("found")) for e in ENDS]
    )
    written = spark.read.schema(recovered.schema).parquet(path)
    return written.select("ride_id", F.inline(ends)).where("found is not null").select("ride_id", "ride_end", "station_name", "found.*")


STATION_ID_RECOVERY_SQL = star_sql(
    """, ends AS (
    SELECT ride_id, 'start' AS ride_end, start_station_business_key AS k, start_station_name AS station_name, start_lat AS la, start_lng AS lo FROM silver_trips
    UNION ALL SELECT ride_id, 'end', end_station_business_key, end_station_name, end_lat, end_lng FROM silver_trips),
named AS (SELECT *, upper(replace(trim(station_name), 'ß', 'ss')) AS plain FROM ends),
candidates AS (SELECT DISTINCT plain, k, s.lat, s.lng FROM named JOIN dim_station s ON s.station_business_key = k WHERE k <> ''),
measured AS (
    SELECT n.ride_id, n.ride_end, n.station_name, c.k,
           2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(c.lat - n.la) / 2), 2)
               + cos(radians(n.la)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - n.lo) / 2), 2)))) AS km
    FROM named n LEFT JOIN candidates c USING (plain) WHERE n.k = '')
SELECT ride_id, ride_end, station_name, count(k) AS candidates, arg_min(k, (km, k)) AS station_business_key, min(km) AS distance_km
FROM measured GROUP BY ALL""".lstrip()
)


def station_id_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing station ids in the clean rides of the warehouse."""
    star = warehouse_star(spark, data_dir)
    folder = f"{job_folder(spark, data_dir, 'station_id_recovery', [RIDE_LOADS])}/{uuid.uuid4().hex}"
    return station_id_recovery(spark, star.silver_trips, star.dim_station, f"{folder}/silver_trips")
