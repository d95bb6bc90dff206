"""Taking a faulty ride archive back out of the stored clean rides."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.relational import join_dimension
from ridemart.plans.replay import PARTITION, SILVER_COLUMNS, SILVER_DDL, TARGET_ORDER, upsert_batch, upsert_batch_by_month
from ridemart.plans.silver import SILVER_TRIPS_CTE
from ridemart.plans.warehouse import job_folder
from ridemart.session import cut
from ridemart.sources.month_table import MonthTable
from ridemart.sources.tables import RIDE_LOADS, read_table


def largest_archive(ride_loads: DataFrame) -> str | None:
    """The source file with the most bronze rows; of several, the least name."""
    sizes = ride_loads.where("source_file is not null").groupBy("source_file").count()
    row = sizes.orderBy(F.desc("count"), "source_file").first()
    return row and row["source_file"]


def withdraw_archive(table: MonthTable, ride_loads: DataFrame, source_file: str) -> DataFrame:
    """Undo what a source file did to the clean ride table, and list the rides that this changes.

    Only rides whose current version came from the file can change.  Each of them gets its newest
    version from the other files back, or leaves the table.  A ride that another file gives alike
    stays as it is, and so do the files of months without a changed ride.  Doing it again changes
    nothing; upserting the file's rows under their old stamps gives the former rides back.
    """
    current = table.read().where(F.col("_source_file") == source_file)
    others = ride_loads.where(~F.col("source_file").eqNullSafe(F.lit(source_file)))
    # The ids alone tell which rides another file has too; only the rows of these few are compared.
    elsewhere = cut(current.select("ride_id").join(others.select("ride_id"), "ride_id", "left_semi"))
    older = upsert_batch(join_dimension(others, elsewhere, "ride_id", "left_semi"))
    pairs = current.select("ride_id", F.struct(*SILVER_COLUMNS).alias("old"), F.col(PARTITION).alias("old_month")).join(
        older.select("ride_id", F.struct(*SILVER_COLUMNS).alias("new"), F.struct(*older.columns).alias("row")), "ride_id", "left"
    )
    changed = pairs.where(~F.col("old").eqNullSafe(F.col("new"))).persist()  # read by several steps
    gone = changed.select("ride_id", F.col("old_month").alias(PARTITION))
    table.exchange(gone, changed.where("row is not null").select("row.*"), "ride_id", {"withdrawn": source_file})
    return changed.select(
        "ride_id",
        F.when(F.col("new").isNull(), "removed").otherwise("reverted").alias("action"),
        F.col("old.ride_date").alias("old_ride_date"),
        F.col("new.ride_date").alias("new_ride_date"),
        F.col("old.trip_minutes").alias("old_trip_minutes"),
        F.col("new.trip_minutes").alias("new_trip_minutes"),
    )


# Builds the clean rides a second time, from the bronze rows of all other files.
RIDE_ARCHIVE_WITHDRAWAL_SQL = (
    "WITH "
    + SILVER_TRIPS_CTE
    + """,
faulty AS (SELECT source_file FROM ride_loads WHERE source_file IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
other_rides AS (SELECT * FROM ride_loads WHERE source_file IS DISTINCT FROM (SELECT source_file FROM faulty)),
"""
    + SILVER_TRIPS_CTE.strip()
    .replace("ride_loads", "other_rides")
    .replace("valid_rides", "other_valid")
    .replace("ranked_rides", "other_ranked")
    .replace("silver_trips", "remaining")
    + """
SELECT o.ride_id, CASE WHEN n.ride_id IS NULL THEN 'removed' ELSE 'reverted' END AS action, o.ride_date AS old_ride_date,
       n.ride_date AS new_ride_date, o.trip_minutes AS old_trip_minutes, n.trip_minutes AS new_trip_minutes
FROM silver_trips o LEFT JOIN remaining n ON n.ride_id = o.ride_id WHERE n.ride_id IS NULL OR o IS DISTINCT FROM n"""
)


def ride_archive_withdrawal_job(spark: SparkSession, data_dir: str, source_file: str | None = None) -> DataFrame:
    """Build the stored clean rides and take an archive out of them, by default the largest one."""
    ride_loads = read_table(spark, data_dir, RIDE_LOADS)
    folder = f"{job_folder(spark, data_dir, 'ride_archive_withdrawal', [RIDE_LOADS])}/{uuid.uuid4().hex}"
    table = MonthTable(spark, f"{folder}/trips", PARTITION, SILVER_DDL)
    table.upsert(upsert_batch_by_month(ride_loads), "ride_id", TARGET_ORDER, together=True)
    return withdraw_archive(table, ride_loads, source_file or largest_archive(ride_loads) or "")
