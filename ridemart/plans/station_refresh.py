"""Station dimension and history kept current from partial results, without reading all rides again.

Three stored tables stand below one folder:

- ``trips``: the clean rides, upserted load by load, by ride month;
- ``days``: each station on each day, with the observation that stands for the day, by ride month;
- ``history``: the stations' versions, in buckets of stations.

A late ride, a correction or a ride that moves to another day changes some months of ``trips``.  Only
those months of ``days`` are made again, and only stations with another day in them get a new history.
Each table notes what it was made from, so a refresh that was stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions.columns import yyyymm
from ridemart.operators.incremental import change_versions
from ridemart.operators.relational import collapse_by_key
from ridemart.plans.replay import (
    PARTITION,
    SILVER_DDL,
    STATION_ATTRIBUTES,
    TARGET_ORDER,
    loads_to_take,
    upsert_batch_by_month,
)
from ridemart.plans.star import number_stations, station_observations
from ridemart.plans.warehouse import state_folder
from ridemart.sources.month_table import MonthTable
from ridemart.sources.tables import RIDE_LOADS, read_table

KEY = "station_business_key"
DAYS = f"{KEY} string, ride_date date, station_name string, lat double, lng double, started_at timestamp_ntz"
VERSIONS = [KEY, "version", *STATION_ATTRIBUTES, "valid_from", "valid_to"]
HISTORY = f"{KEY} string, version bigint, station_name string, lat double, lng double, valid_from date, valid_to date"
BUCKET = "station_bucket"
BUCKETS = 32


def station_days(trips: DataFrame) -> DataFrame:
    """The newest observation of each station on each day (ties: greatest name, lat, lng).

    Days are partial results of both the dimension and the history.
    """
    newest = ["started_at", *STATION_ATTRIBUTES]
    days = collapse_by_key(station_observations(trips), [KEY, "ride_date"], [*STATION_ATTRIBUTES, "started_at"], newest)
    return days.withColumn(PARTITION, yyyymm("ride_date"))


def months_to_take(source: MonthTable, notes: dict[str, str]) -> dict[int, tuple[list[str], list[str]]]:
    """Months of ``source`` that changed since the notes were taken: their changes then and now."""
    noted = {int(name.removeprefix("month ")): note.split() for name, note in notes.items() if name.startswith("month ")}
    now = source.entry.months
    return {m: (noted.get(m, []), now.get(m, [])) for m in noted.keys() | now.keys() if noted.get(m, []) != now.get(m, [])}


def as_notes(months: dict[int, tuple[list[str], list[str]]]) -> dict[str, str]:
    return {f"month {month}": " ".join(now) for month, (_, now) in months.items()}


def refresh_days(trips: MonthTable, days: MonthTable) -> None:
    """Make the station days of changed ride months again."""
    months = months_to_take(trips, days.notes)
    if months:
        days.replace_months(station_days(trips.read(list(months))), list(months), as_notes(months))


def refresh_history(days: MonthTable, history: MonthTable) -> None:
    """Make the versions of stations with changed days again; buckets without one keep their files.

    A changed month's days are compared with those that the history was made from.
    """
    months = months_to_take(days, history.notes)
    if not months:
        return
    shown = [KEY, "ride_date", *STATION_ATTRIBUTES]
    # Months that are new to the history have nothing to compare with: all their stations are concerned.
    new = days.read_changes({m: now for m, (old, now) in months.items() if not old}).select(KEY)
    then = days.read_changes({m: old for m, (old, _) in months.items()}).select(shown)
    now = days.read_changes({m: now for m, (old, now) in months.items() if old}).select(shown)
    stations = new.union(then.exceptAll(now).union(now.exceptAll(then)).select(KEY)).distinct().persist()
    bucket = F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int").alias(BUCKET)
    buckets = [r[0] for r in stations.select(bucket).distinct().collect()]
    if buckets:
        changed = change_versions(days.read().join(stations, KEY, "left_semi"), KEY, "ride_date", STATION_ATTRIBUTES)
        kept = history.read(buckets).join(stations, KEY, "left_anti")
        history.replace_months(kept.unionByName(changed.select(*VERSIONS, bucket)), buckets, as_notes(months))
    else:
        history.note(as_notes(months))
    stations.unpersist()


def refresh_stations(spark: SparkSession, ride_loads: DataFrame, folder: str) -> tuple[MonthTable, MonthTable]:
    """Take the loads that came since the last refresh, and return the stored days and history."""
    trips = MonthTable(spark, f"{folder}/trips", PARTITION, SILVER_DDL)
    due = loads_to_take(ride_loads, trips.notes)
    if due:
        notes = {name: note for noted in due.values() for name, note in noted.items()}
        rides = upsert_batch_by_month(ride_loads.where(F.col("load_id").isin(list(due))))
        trips.upsert(rides, "ride_id", TARGET_ORDER, notes, together=True)
    days = MonthTable(spark, f"{folder}/days", PARTITION, f"{DAYS}, {PARTITION} int")
    history = MonthTable(spark, f"{folder}/history", BUCKET, f"{HISTORY}, {BUCKET} int")
    refresh_days(trips, days)
    refresh_history(days, history)
    return days, history


def station_dimension_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension, merged from stored station days after taking new loads."""
    folder = state_folder(spark, data_dir, "station_refresh", [RIDE_LOADS])
    days, _ = refresh_stations(spark, read_table(spark, data_dir, RIDE_LOADS), folder)
    return number_stations(days.read())


def station_history_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 station history, with only the stations concerned by new loads computed again."""
    folder = state_folder(spark, data_dir, "station_refresh", [RIDE_LOADS])
    _, history = refresh_stations(spark, read_table(spark, data_dir, RIDE_LOADS), folder)
    return history.read().select(*VERSIONS).orderBy(KEY, "version")
