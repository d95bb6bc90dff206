"""How a month's ride figures change after they were first reported.

Late rides, corrections and reloaded archives reach bronze months after the rides themselves.  The
snapshot of a month is the clean ride table as it stood at the month's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.functions.columns import trip_minutes, yyyymm
from ridemart.operators.cleaning import valid_rides
from ridemart.operators.relational import latest_per_key
from ridemart.plans.silver import RIDE_TIEBREAK, RIDE_VERSION_ORDER, VALID_RIDES_CTE, ride_version_order
from ridemart.sources.tables import RIDE_LOADS, read_table


def month_figure_revisions(ride_loads: DataFrame) -> DataFrame:
    """Rides and mean trip minutes of every ride month, as each month-end snapshot had them.

    Rides are read once, not once per snapshot: a ride's version counts from the month that brought it
    until the month that brings the next one, so each adds to the figures at its first month and
    takes away at the next one's.  ``final_share`` compares with the last snapshot; it is NULL where
    that has no rides of the month.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("_ingested_at") / 86400).cast("int"))
    loaded = ride_loads.withColumn("snapshot_month", yyyymm(day))
    months = F.lit(sorted(r[0] for r in loaded.select("snapshot_month").distinct().collect())).cast("array<int>")
    valid = valid_rides(loaded)
    newest = latest_per_key(valid, ["ride_id", "snapshot_month"], ride_version_order(valid.columns))
    following = F.lead("snapshot_month").over(Window.partitionBy("ride_id").orderBy("snapshot_month"))

    def change(month, sign: int):
        return F.struct(
            month.alias("since"), F.lit(sign).alias("rides"), (trip_minutes("started_at", "ended_at") * sign).alias("minutes")
        )

    versions = newest.withColumn("_next", following).select(
        yyyymm("started_at").alias("ride_month"), F.inline(F.array(change(F.col("snapshot_month"), 1), change(F.col("_next"), -1)))
    )
    changes = versions.where("since is not null").groupBy("ride_month", "since").agg(F.sum("rides").alias("n"), F.sum("minutes").alias("m"))
    # From here on there is a row per pair of months.
    later = F.explode(F.filter(months, lambda m: m >= F.col("since"))).alias("snapshot_month")
    figures = changes.select("ride_month", "n", "m", later).groupBy("snapshot_month", "ride_month").agg(
        F.sum("n").alias("rides"), F.sum("m").alias("minutes")
    )
    last = F.max(F.when(F.col("snapshot_month") == F.array_max(months), F.col("rides"))).over(Window.partitionBy("ride_month"))
    return (
        figures.where("rides > 0")
        .withColumn("final_share", F.col("rides") / last)
        .select("snapshot_month", "ride_month", "rides", (F.col("minutes") / F.col("rides")).alias("avg_trip_minutes"), "final_share")
        .orderBy("snapshot_month", "ride_month")
    )


# Builds each snapshot by itself, from all rows loaded by its end.
MONTH_FIGURE_REVISIONS_SQL = (
    "WITH "
    + VALID_RIDES_CTE
    + """,
snapshots AS (SELECT DISTINCT CAST(strftime(_ingested_at, '%Y%m') AS INTEGER) AS snapshot_month FROM ride_loads),
built AS (
    SELECT s.snapshot_month, r.*, row_number() OVER (PARTITION BY s.snapshot_month, ride_id ORDER BY """
    + ", ".join(f"{c} DESC NULLS LAST" for c in RIDE_VERSION_ORDER + RIDE_TIEBREAK)
    + """) AS rn
    FROM snapshots s JOIN valid_rides r ON CAST(strftime(_ingested_at, '%Y%m') AS INTEGER) <= s.snapshot_month),
figures AS (
    SELECT snapshot_month, CAST(year(started_at) * 100 + month(started_at) AS INTEGER) AS ride_month, count(*) AS rides,
           avg(date_diff('minute', started_at, ended_at)) AS avg_trip_minutes
    FROM built WHERE rn = 1 GROUP BY ALL)
SELECT f.*, f.rides / l.rides AS final_share FROM figures f
LEFT JOIN (SELECT * FROM figures WHERE snapshot_month = (SELECT max(snapshot_month) FROM snapshots)) l USING (ride_month)
ORDER BY 1, 2"""
)


def month_figure_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride figures per month as first reported and as revised since."""
    return month_figure_revisions(read_table(spark, data_dir, RIDE_LOADS))
