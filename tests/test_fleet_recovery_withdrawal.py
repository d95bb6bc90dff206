"""Bikes in use at once, recovered station ids, and ride archives taken back out."""

from __future__ import annotations

import datetime
import os

import pytest

from ridemart.plans import fleet, recovery, withdrawal
from ridemart.plans.silver import silver_trips
from ridemart.plans.star import dim_station
from tests.conftest import data_root
from tests.oracle import assert_same_rows

TABLES = ["ride_loads", "weather_fetches", "holiday_loads"]
JOBS = [
    (fleet.fleet_in_use_job, fleet.FLEET_IN_USE_SQL),
    (recovery.station_id_recovery_job, recovery.STATION_ID_RECOVERY_SQL),
    (withdrawal.ride_archive_withdrawal_job, withdrawal.RIDE_ARCHIVE_WITHDRAWAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_against_sql(spark, job, sql, folder):
    data = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data), sql, data, TABLES)


def test_fleet_at_the_edges_of_days_and_rides(spark):
    at = lambda day, hour, minute=0: datetime.datetime(2024, 5, day, hour, minute)
    rides = [
        (at(1, 10), at(1, 11)),
        (at(1, 11), at(1, 12)),  # takes over as the first one ends
        (at(1, 23), at(4, 0)),  # out for two whole days, back at midnight
        (at(3, 8), at(3, 8)),  # no time at all
        (at(3, 9), at(3, 9, 30)),
    ]
    found = fleet.fleet_in_use(spark.createDataFrame(rides, "started_at timestamp_ntz, ended_at timestamp_ntz"))
    day = lambda d: datetime.date(2024, 5, d)
    expected = [(day(1), 1, at(1, 10), 3), (day(2), 1, at(2, 0), 24), (day(3), 2, at(3, 9), 24.5)]
    assert [tuple(r) for r in found.collect()] == expected


def test_recovery_takes_the_nearest_station_of_the_same_name(spark, scratch):
    rows = [
        ("near", "k1", "Hauptstraße", 40.70),
        ("tie", "k0", "HAUPTSTRASSE ", 40.70),
        ("far", "k2", "hauptstrasse", 40.90),
        ("other", "k3", "Haupt Strasse", 40.71),
        ("asks", "", " hauptstrasse", 40.71),
        ("alone", "", "Nowhere", 40.71),
    ]
    rides = spark.createDataFrame(rows, "ride_id string, start_station_business_key string, start_station_name string, start_lat double")
    trips = rides.selectExpr(
        "ride_id",
        "timestamp_ntz'2024-05-01 10:00:00' AS started_at",
        "timestamp_ntz'2024-05-01 10:05:00' AS ended_at",
        "start_station_business_key",
        "start_station_name",
        "start_lat",
        "-74.0D AS start_lng",
        "'k9' AS end_station_business_key",
        "'Elsewhere' AS end_station_name",
        "40.5D AS end_lat",
        "-74.0D AS end_lng",
        "'member' AS user_type",
        "'classic_bike' AS bike_type",
        "5L AS trip_minutes",
        "date'2024-05-01' AS ride_date",
    )
    found = recovery.station_id_recovery(spark, trips, dim_station(trips), f"{scratch}/trips")
    rows = {r.ride_id: r for r in found.collect()}
    assert set(rows) == {"asks", "alone"}
    assert (rows["asks"].candidates, rows["asks"].station_business_key) == (3, "k0")
    assert rows["asks"].distance_km == pytest.approx(1.112, abs=0.001)
    assert tuple(rows["alone"])[3:] == (0, None, None)
    written = {r.ride_id: r.start_station_business_key for r in spark.read.parquet(f"{scratch}/trips").collect()}
    assert written == {"near": "k1", "tie": "k0", "far": "k2", "other": "k3", "asks": "k0", "alone": ""}
