"""How many bikes are out on rides at the same moment, to size the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.functions.columns import elapsed_seconds
from ridemart.plans.silver import SILVER_TRIPS_CTE
from ridemart.plans.warehouse import warehouse_star


def hours_in_use(rides: DataFrame) -> DataFrame:
    """Hours that bikes were out on each date; a ride past midnight counts on every date it reaches."""
    day = F.explode(F.sequence(F.to_date("started_at"), F.to_date("ended_at"))).alias("date")
    begin = F.greatest("started_at", F.col("date").cast("timestamp_ntz"))
    end = F.least("ended_at", F.date_add("date", 1).cast("timestamp_ntz"))
    parts = rides.select("started_at", "ended_at", day).where(end > begin)
    return parts.groupBy("date").agg((F.sum(elapsed_seconds(begin, end)) / 3600).alias("bike_hours"))


def bikes_out(rides: DataFrame) -> DataFrame:
    """The greatest number of bikes out at once on each date, and the first moment with that number.

    A start adds a bike and an end takes one away.  Changes are summed per moment before they are
    moved, and counted up hour by hour, so a busy day is spread over tasks; only one row per hour of
    the calendar is put in a single order.
    """

    def change(moment, bikes: int):
        return F.struct(moment.alias("moment"), F.lit(bikes).alias("change"))

    first, last = F.to_date("started_at"), F.to_date("ended_at")
    # Bikes still out at midnight count from then on, even if no ride starts or ends that day.
    midnights = F.when(last > first, F.sequence(F.date_add(first, 1), last)).otherwise(F.array().cast("array<date>"))
    changes = F.concat(
        F.array(change(F.col("started_at"), 1), change(F.col("ended_at"), -1)),
        F.transform(midnights, lambda day: change(day.cast("timestamp_ntz"), 0)),
    )
    moments = rides.select(F.inline(changes)).groupBy("moment").agg(F.sum("change").alias("change"))
    in_hour = Window.partitionBy("date", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.select(
        "moment", "change", F.to_date("moment").alias("date"), F.hour("moment").alias("hour")
    ).withColumn("fewer", -F.sum("change").over(in_hour))
    hours = counted.groupBy("date", "hour").agg(F.sum("change").alias("change"), F.min(F.struct("fewer", "moment")).alias("top"))
    earlier = F.sum("change").over(Window.orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1))
    whole = F.struct((F.col("top.fewer") - F.coalesce(earlier, F.lit(0))).alias("fewer"), F.col("top.moment").alias("moment"))
    best = hours.select("date", whole.alias("top")).groupBy("date").agg(F.min("top").alias("top"))
    return best.select("date", (-F.col("top.fewer")).alias("peak_bikes"), F.col("top.moment").alias("peak_at"))


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Per date with any bike in use: peak_bikes, peak_at and bike_hours.

    A ride keeps its bike from its start up to, but not including, its end.
    """
    rides = trips.where("ended_at > started_at").select("started_at", "ended_at")
    return bikes_out(rides).join(hours_in_use(rides), "date").orderBy("date")


# Counts, at the start of every part of a ride, the parts that are under way then.
FLEET_IN_USE_SQL = (
    "WITH "
    + SILVER_TRIPS_CTE
    + """,
days AS (
    SELECT started_at, ended_at,
           unnest(generate_series(date_trunc('day', started_at), date_trunc('day', ended_at), INTERVAL 1 DAY)) AS day
    FROM silver_trips),
parts AS (
    SELECT CAST(day AS DATE) AS date, greatest(started_at, day) AS a, least(ended_at, day + INTERVAL 1 DAY) AS b
    FROM days WHERE least(ended_at, day + INTERVAL 1 DAY) > greatest(started_at, day)),
counts AS (
    SELECT m.date, m.a AS moment, count(*) AS bikes FROM (SELECT DISTINCT date, a FROM parts) m
    JOIN parts p ON p.date = m.date AND p.a <= m.a AND p.b > m.a GROUP BY ALL),
peaks AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY bikes DESC, moment) AS rn FROM counts)
SELECT date, bikes AS peak_bikes, moment AS peak_at, bike_hours
FROM peaks JOIN (SELECT date, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS bike_hours FROM parts GROUP BY date) USING (date)
WHERE rn = 1 ORDER BY date"""
)


def fleet_in_use_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes in use at once, day by day, over the clean rides of the warehouse."""
    return fleet_in_use(warehouse_star(spark, data_dir).silver_trips)
