"""Load-by-load refreshes: strict high-water replay, upsert replay, stable ids, compaction, history.

Bronze arrives in loads.  These jobs reproduce what a scheduled refresh does to the clean ride
table and the station dimension as loads arrive, and keep bronze idempotent under reloads.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemart.functions.columns import yyyymm
from ridemart.operators.cleaning import valid_rides
from ridemart.operators.incremental import (
    after_high_water,
    change_versions,
    compact_versions,
    dense_ids_by_first_run,
    mark_before_each_run,
)
from ridemart.operators.relational import collapse_by_key, join_dimension, latest_per_key
from ridemart.plans.silver import (
    SILVER_TRIPS_CTE,
    VALID_RIDES_CTE,
    newest_valid_versions,
    newest_valid_versions_by_month,
    ride_version_order,
    shape_trips,
)
from ridemart.plans.star import station_observations
from ridemart.plans.warehouse import state_folder
from ridemart.schemas import RIDE_LOADS, SILVER_TRIPS, ddl, names
from ridemart.sources.month_table import MonthTable
from ridemart.sources.tables import RIDE_LOADS as RIDE_LOADS_TABLE
from ridemart.sources.tables import read_table

SILVER_COLUMNS = names(SILVER_TRIPS)
SILVER_DDL = ddl(SILVER_TRIPS)
PARTITION = "ride_month"


def versions_per_load(ride_loads: DataFrame, load_cols: list[str]) -> DataFrame:
    """Valid rows reduced to one version per ride within each load (silver's version order)."""
    valid = valid_rides(ride_loads)
    return latest_per_key(valid, ["ride_id", *load_cols], ride_version_order(valid.columns))


def loads_to_take(ride_loads: DataFrame, notes: dict[str, str]) -> dict[int, dict[str, str]]:
    """Loads, in order of arrival, that a table's notes don't have yet, each with its own note.

    A note has a load's number of rows, so a load that has grown since is taken again.
    """
    rows = ride_loads.groupBy("load_id").agg(F.max("_ingested_at").alias("t"), F.count("*").alias("n"))
    noted = {r["load_id"]: {f"load {r['load_id']}": str(r["n"])} for r in rows.orderBy("t", "load_id").collect()}
    return {load: note for load, note in noted.items() if not note.items() <= notes.items()}


# --- strict high-water replay -------------------------------------------------------------------


def trips_high_water_load(spark: SparkSession, ride_loads: DataFrame, path: str) -> DataFrame:
    """The strict high-water clean-ride refresh: upserts the newly loaded rides into the table at ``path``.

    A run belongs to each load stamp.  It builds the clean rides from bronze up to its stamp, keeps
    those dated strictly after the table's greatest ride_date (all of them while the table is
    empty) and upserts them by ride_id.  A stamp's rows are newer than all earlier ones, so run
    k's candidates are exactly the rides whose newest valid version carries stamp k, and the mark
    before each run is the running maximum of earlier candidates' dates.  The runs that are due
    are therefore taken together: their marks come from one small aggregate per stamp, and their
    rides are filtered and merged (latest kept run wins) in one distributed pass.

    The table's mark and last run are stored with it in one step, so a refresh that was stopped is
    done again from the same mark.  Late rides, same-day rides and corrections dated on or before
    the mark are lost; that is how this refresh works.
    """
    table = MonthTable(spark, path, PARTITION, SILVER_DDL)
    last, mark = (table.notes.get(name) for name in ("last_run", "mark"))
    due = after_high_water(ride_loads, "_ingested_at", last and F.timestamp_micros(F.lit(int(last))))
    runs = due.groupBy("_ingested_at").agg(F.unix_micros("_ingested_at").alias("micros")).orderBy("micros").collect()
    if not runs:
        return table.read().select(*SILVER_COLUMNS)
    candidates = shape_trips(versions_per_load(due, ["_ingested_at"]), keep=["_ingested_at"])
    per_run = {r["_ingested_at"]: r["best"] for r in candidates.groupBy("_ingested_at").agg(F.max("ride_date").alias("best")).collect()}
    before = datetime.date.fromisoformat(mark) if mark else None
    marks = mark_before_each_run(spark, [r["_ingested_at"] for r in runs], per_run, before)
    kept = join_dimension(candidates, marks.withColumnRenamed("run", "_ingested_at"), "_ingested_at").where(
        F.col("mark_before").isNull() | (F.col("ride_date") > F.col("mark_before"))
    )
    rides = latest_per_key(kept, ["ride_id"], ["_ingested_at"]).select(*SILVER_COLUMNS, yyyymm("ride_date").alias(PARTITION))
    notes = {"last_run": str(runs[-1]["micros"])}
    dates = [d for d in (before, *per_run.values()) if d is not None]
    table.upsert(rides, "ride_id", notes=notes | ({"mark": max(dates).isoformat()} if dates else {}))
    return table.read().select(*SILVER_COLUMNS)


def trips_high_water_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict high-water clean-ride refresh, brought up to date with every load."""
    folder = state_folder(spark, data_dir, "trips_high_water_load", [RIDE_LOADS_TABLE])
    return trips_high_water_load(spark, read_table(spark, data_dir, RIDE_LOADS_TABLE), f"{folder}/trips")


# --- upsert replay ------------------------------------------------------------------------------

# Hidden version columns kept in the target so merges compare versions, not arrival order:
# the raw bronze fields of the version order that the clean layout renames or fills in.
VERSION_COLUMNS = [
    "_ingested_at",
    "_end_station_id",
    "_start_station_id",
    "_load_id",
    "_member_casual",
    "_bike_type",
    "_source_file",
]
# The clean table's version order, restated over target columns.
TARGET_ORDER = [
    "_ingested_at",
    "ended_at",
    "_end_station_id",
    "_start_station_id",
    "_load_id",
    "started_at",
    "end_station_name",
    "start_station_name",
    "end_lat",
    "end_lng",
    "start_lat",
    "start_lng",
    "_member_casual",
    "_bike_type",
    "_source_file",
]


def upsert_batch(rides: DataFrame) -> DataFrame:
    """One load's rows as target rows: valid only, newest version per ride, version columns kept."""
    return target_rows(newest_valid_versions(rides))


def upsert_batch_by_month(rides: DataFrame) -> DataFrame:
    """``upsert_batch`` with the rides of a month lying together, for large batches."""
    return target_rows(newest_valid_versions_by_month(rides))


def target_rows(rides: DataFrame) -> DataFrame:
    """Valid bronze rows in the target's layout, version columns kept."""
    renamed = rides.select(
        "*",
        F.col("end_station_id").alias("_end_station_id"),
        F.col("start_station_id").alias("_start_station_id"),
        F.col("load_id").alias("_load_id"),
        F.col("member_casual").alias("_member_casual"),
        F.col("bike_type").alias("_bike_type"),
        F.col("source_file").alias("_source_file"),
    )
    shaped = shape_trips(renamed, keep=VERSION_COLUMNS)
    return shaped.withColumn(PARTITION, yyyymm("ride_date"))


def trips_upsert_replay(spark: SparkSession, ride_loads: DataFrame, path: str, loads: list | None = None) -> DataFrame:
    """Upsert each load, alone and in arrival order, into the month-partitioned clean-ride table at ``path``.

    Takes the loads that the table has not had yet, or those given.  Each run rewrites only the
    months it touches, including a month that held a replaced version; a month left empty leaves
    the table.  Merges keep the greater version (newest load stamp, then silver's tiebreaks), so
    a rerun of any load leaves the table unchanged and the end state equals the clean ride table.
    """
    table = MonthTable(spark, path, PARTITION, SILVER_DDL)
    due = loads_to_take(ride_loads, table.notes) if loads is None else dict.fromkeys(loads, {})
    rows = target_rows(valid_rides(ride_loads.where(F.col("load_id").isin(list(due)))))
    table.upsert_each(rows, "_load_id", due, "ride_id", TARGET_ORDER)
    return table.read().select(*SILVER_COLUMNS)


def trips_upsert_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-row-safe refresh: every load upserted by ride id into a partitioned table."""
    folder = state_folder(spark, data_dir, "trips_upsert_replay", [RIDE_LOADS_TABLE])
    return trips_upsert_replay(spark, read_table(spark, data_dir, RIDE_LOADS_TABLE), f"{folder}/trips")


# --- stable station ids -------------------------------------------------------------------------


def load_runs(ride_loads: DataFrame) -> DataFrame:
    """Loads numbered in arrival order (stamp, then load id): one row per load."""
    loads = ride_loads.groupBy("load_id").agg(F.max("_ingested_at").alias("_stamp"))
    return loads.withColumn("run", F.row_number().over(Window.orderBy("_stamp", "load_id"))).drop("_stamp")


def stable_dimension_ids(ride_loads: DataFrame) -> DataFrame:
    """Station ids that never change as loads arrive; new keys get the next ids in key order.

    Each load contributes the start and end keys (NULL as '') of its valid rows.  A key's id is
    its position in (first run that saw it, key) order, which is what numbering each run's new
    keys after the largest id so far produces.
    """
    runs = load_runs(ride_loads)
    valid = valid_rides(ride_loads)
    keys = valid.select(
        "load_id",
        F.inline(
            F.array(
                F.struct(F.coalesce("start_station_id", F.lit("")).alias("station_business_key")),
                F.struct(F.coalesce("end_station_id", F.lit("")).alias("station_business_key")),
            )
        ),
    ).distinct()
    keyed = join_dimension(keys, runs, "load_id")
    numbered = dense_ids_by_first_run(keyed, "station_business_key", "run", "station_id")
    first_load = runs.select(F.col("run"), F.col("load_id").alias("first_load_id"))
    return join_dimension(numbered, first_load, "run").select("station_business_key", "station_id", "first_load_id").orderBy("station_id")


def stable_dimension_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station surrogate keys kept stable across every load."""
    return stable_dimension_ids(read_table(spark, data_dir, RIDE_LOADS_TABLE))


STABLE_DIMENSION_IDS_SQL = (
    "WITH runs AS (SELECT load_id, row_number() OVER (ORDER BY max(_ingested_at), load_id) AS run FROM ride_loads "
    "GROUP BY load_id), "
    + VALID_RIDES_CTE
    + """,
keys AS (SELECT DISTINCT load_id, coalesce(start_station_id, '') AS k FROM valid_rides
         UNION SELECT DISTINCT load_id, coalesce(end_station_id, '') FROM valid_rides),
firsts AS (SELECT k, min(run) AS run FROM keys JOIN runs USING (load_id) GROUP BY k)
SELECT f.k AS station_business_key, CAST(row_number() OVER (ORDER BY f.run, f.k) AS BIGINT) AS station_id,
       r.load_id AS first_load_id
FROM firsts f JOIN runs r ON r.run = f.run ORDER BY 2"""
)


# --- bronze compaction --------------------------------------------------------------------------

# Version order of bronze rows sharing a sort key: newest load, then these columns (NULLs lowest).
COMPACTION_ORDER = [
    "_ingested_at",
    "ended_at",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lng",
    "start_station_name",
    "start_lat",
    "start_lng",
    "member_casual",
    "bike_type",
    "load_id",
    "source_file",
]


def bronze_compaction(ride_loads: DataFrame) -> DataFrame:
    """Newest loaded row per bronze sort key (start day, start station id, ride id).

    All versions of one key share a start day, hence a month, so compaction is exact per
    month partition and only the months a load touches need rewriting.
    """
    key = [F.to_date("started_at"), F.col("start_station_id"), F.col("ride_id")]
    return compact_versions(ride_loads, key, COMPACTION_ORDER).select(*names(RIDE_LOADS))


BRONZE_COMPACTION_SQL = (
    "SELECT " + ", ".join(names(RIDE_LOADS)) + " FROM (SELECT *, row_number() OVER (PARTITION BY CAST(started_at AS DATE), "
    "start_station_id, ride_id ORDER BY " + ", ".join(f"{c} DESC NULLS LAST" for c in COMPACTION_ORDER) + ") AS rn "
    "FROM ride_loads) WHERE rn = 1"
)


def compact_bronze(spark: SparkSession, ride_loads: DataFrame, path: str) -> DataFrame:
    """Bring the compacted bronze table at ``path`` up to date with new loads, and return it.

    Only the new loads' rows are read, and only the months in which they have rides are compacted
    again, together with what these months held.  Other months keep their files.
    """
    table = MonthTable(spark, path, "yyyymm", ddl(RIDE_LOADS))
    due = loads_to_take(ride_loads, table.notes)
    if due:
        rows = ride_loads.where(F.col("load_id").isin(list(due))).withColumn("yyyymm", yyyymm("started_at"))
        touched = [r[0] for r in rows.select("yyyymm").distinct().collect()]
        held = table.read(touched).select(*names(RIDE_LOADS)).unionByName(rows.select(*names(RIDE_LOADS)))
        compacted = bronze_compaction(held).withColumn("yyyymm", yyyymm("started_at"))
        table.replace_months(compacted, touched, {k: v for note in due.values() for k, v in note.items()})
    return table.read().select(*names(RIDE_LOADS))


def bronze_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bronze ride table so reloads are idempotent."""
    folder = state_folder(spark, data_dir, "bronze_compaction", [RIDE_LOADS_TABLE])
    return compact_bronze(spark, read_table(spark, data_dir, RIDE_LOADS_TABLE), f"{folder}/bronze_rides")


# --- station history ----------------------------------------------------------------------------


STATION_ATTRIBUTES = ["station_name", "lat", "lng"]


def daily_stations(trips: DataFrame) -> DataFrame:
    """Each station on each day on which a clean ride began or ended there.

    The newest observation (ties: greatest name, lat, lng) represents the day, so a busy station
    costs one row per day in later ordered steps.
    """
    order = ["started_at", *STATION_ATTRIBUTES]
    return collapse_by_key(station_observations(trips), ["station_business_key", "ride_date"], STATION_ATTRIBUTES, order)


def station_history(trips: DataFrame) -> DataFrame:
    """Type 2 station dimension from the clean rides' endpoint observations.

    A new version starts whenever a station's (name, lat, lng) differs from the previous day's.
    """
    versions = change_versions(daily_stations(trips), "station_business_key", "ride_date", STATION_ATTRIBUTES)
    return versions.select(
        "station_business_key", "version", "station_name", "lat", "lng", "valid_from", "valid_to"
    ).orderBy("station_business_key", "version")


STATION_HISTORY_SQL = (
    "WITH "
    + SILVER_TRIPS_CTE
    + """,
obs AS (
    SELECT start_station_business_key AS k, start_station_name AS n, start_lat AS la, start_lng AS lo, started_at, ride_date FROM silver_trips
    UNION ALL SELECT end_station_business_key, end_station_name, end_lat, end_lng, started_at, ride_date FROM silver_trips),
daily AS (
    SELECT k, ride_date, n, la, lo FROM (
        SELECT *, row_number() OVER (PARTITION BY k, ride_date ORDER BY started_at DESC, n DESC, la DESC, lo DESC) AS rn FROM obs)
    WHERE rn = 1),
flagged AS (
    SELECT *, CASE WHEN lag(ride_date) OVER w IS NULL OR lag(n) OVER w IS DISTINCT FROM n
                   OR lag(la) OVER w IS DISTINCT FROM la OR lag(lo) OVER w IS DISTINCT FROM lo THEN 1 ELSE 0 END AS is_new
    FROM daily WINDOW w AS (PARTITION BY k ORDER BY ride_date)),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY k ORDER BY ride_date ROWS UNBOUNDED PRECEDING) AS version FROM flagged)
SELECT k AS station_business_key, CAST(version AS BIGINT) AS version, n AS station_name, la AS lat, lo AS lng,
       ride_date AS valid_from, lead(ride_date) OVER (PARTITION BY k ORDER BY version) AS valid_to
FROM numbered WHERE is_new = 1 ORDER BY 1, 2"""
)


def station_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 station history over the clean rides of the warehouse."""
    from ridemart.plans.warehouse import warehouse_star

    return station_history(warehouse_star(spark, data_dir).silver_trips)
