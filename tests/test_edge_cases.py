"""Nine hand-made rides with hand-computed answers, run through the whole star."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridemart.plans import analytics, serving
from ridemart.plans.warehouse import build_star
from ridemart.schemas import RIDE_LOADS, ddl

UTC = dt.timezone.utc
O = ("O", "Origin Sq", 40.750585, -73.994685)
A = ("A", "A St", 40.76, -73.98)
B = ("B", "B Ave", 40.745, -73.985)
C = ("C", "Corner Edge", 41.0, -73.6)


def ride(ride_id, load, start, end, to, rider, bike="classic_bike", end_name=None, end_lat=None):
    stamp = dt.datetime(2025, 9, 16, 5, 0, tzinfo=UTC) + dt.timedelta(days=load)
    return (
        ride_id, bike, start, end, O[1], O[0], end_name if end_name is not None else to[1], to[0],
        O[2], O[3], end_lat if end_lat is not None else to[2], to[3], rider, stamp, load, f"rides-202509-s000{load}.zip",
    )


def t(day, hh, mm, ss=0, ms=0):
    return dt.datetime(2025, day[0], day[1], hh, mm, ss, ms * 1000)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    # Made-up rides for the test: supersession, an invalid newer version, minute boundaries,
    # a missing end name, a zero latitude and a ride ending on the box corner.
    rows = [
        ride("R001", 1, t((9, 1), 10, 0, 59, 900), t((9, 1), 10, 1, 0, 100), A, "member"),
        ride("R002", 1, t((9, 1), 11, 0), t((9, 1), 11, 10), B, "casual"),
        ride("R002", 2, t((9, 1), 11, 0), t((9, 1), 11, 20), B, "casual"),
        ride("R003", 1, t((8, 31), 23, 50), t((9, 1), 0, 5), A, "member"),
        ride("R003", 2, t((8, 31), 23, 50), t((8, 31), 23, 40), A, "member"),
        ride("R004", 1, t((9, 6), 9, 0), t((9, 6), 9, 0), O, "casual"),
        ride("R005", 1, t((9, 2), 8, 0), t((9, 2), 8, 30), A, "member", end_name=None),
        ride("R006", 1, t((9, 2), 8, 0), t((9, 2), 8, 30), A, "member", end_lat=0.0),
        ride("R007", 1, t((9, 7), 12, 0), t((9, 7), 13, 2), C, "member"),
    ]
    rides = spark.createDataFrame(rows, ddl(RIDE_LOADS))
    # R005's end name must be NULL: build it explicitly.
    rides = rides.withColumn(
        "end_station_name", F.when(F.col("ride_id") == "R005", F.lit(None)).otherwise(F.col("end_station_name"))
    )
    measures = ["weather_code", "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "rain_sum",
                "snowfall_sum", "precipitation_hours", "wind_speed_10m_max", "shortwave_radiation_sum"]

    def response(fetch_id, first_day, values):
        local_midnight = dt.datetime(2025, first_day[0], first_day[1], 4, 0, tzinfo=UTC)
        start = int(local_midnight.timestamp())
        arrays = {m: [0.0] * len(values) for m in measures}
        for i, (tmax, tmin, rain) in enumerate(values):
            arrays["temperature_2m_max"][i] = float(tmax)
            arrays["temperature_2m_min"][i] = float(tmin)
            arrays["temperature_2m_mean"][i] = (tmax + tmin) / 2
            arrays["rain_sum"][i] = float(rain)
        return (fetch_id, dt.datetime(2025, 9, 10, tzinfo=UTC), 40.75, -73.99, "America/New_York", -14400, start,
                start + 86400 * len(values), 86400, *[arrays[m] for m in measures])

    weather_schema = (
        "fetch_id bigint, fetched_at timestamp, latitude double, longitude double, timezone string, "
        "utc_offset_seconds bigint, time bigint, time_end bigint, interval_seconds bigint, "
        + ", ".join(f"{m} array<float>" for m in measures)
    )
    weather = spark.createDataFrame(
        [response(1, (8, 31), [(25, 18, 0), (25, 18, 0)]), response(2, (9, 6), [(20, 15, 4.5)])], weather_schema
    )
    days = [dt.date(2025, 8, 31) + dt.timedelta(days=i) for i in range(7)]
    loaded = dt.datetime(2025, 9, 10, tzinfo=UTC)
    holidays = spark.createDataFrame(
        [(d, 1 if d == dt.date(2025, 9, 1) else 0, 0, loaded) for d in days],
        "date date, is_national_holiday int, is_new_york_holiday int, _ingested_at timestamp",
    )
    return build_star(spark, rides, weather, holidays, str(tmp_path_factory.mktemp("edge")))


def test_clean_rides_and_fact(star):
    trips = {r.ride_id: r for r in star.silver_trips.collect()}
    assert sorted(trips) == ["R001", "R002", "R003", "R004", "R007"]
    assert trips["R001"].trip_minutes == 1
    assert trips["R002"].trip_minutes == 20
    assert trips["R003"].trip_minutes == 15 and trips["R003"].ride_date == dt.date(2025, 8, 31)
    assert trips["R004"].trip_minutes == 0 and trips["R007"].trip_minutes == 62
    fact = {r.ride_id: r for r in star.fact_bike_ride.collect()}
    assert len(fact) == 5 and fact["R007"].weather_id is None
    cal = {r.date: r for r in star.dim_time.collect()}
    assert cal[dt.date(2025, 9, 1)].is_national_holiday == 1
    assert cal[dt.date(2025, 8, 31)].weekday == 7 and cal[dt.date(2025, 8, 31)].season == "summer"
    assert cal[dt.date(2025, 9, 7)].is_weekend == 1 and cal[dt.date(2025, 9, 7)].season == "autumn"


def test_questions(star):
    assert [tuple(r) for r in analytics.rides_by_temperature(star).collect()] == [(20.0, 15.0, 1), (25.0, 18.0, 3)]
    assert [tuple(r) for r in analytics.rides_by_rain(star).collect()] == [(0.0, 3), (4.5, 1)]
    assert [tuple(r) for r in analytics.duration_by_user(star).collect()] == [("casual", 10.0), ("member", 26.0)]
    dist = {r.user_type_name: round(r.avg_distance_km, 4) for r in analytics.distance_by_user(star).collect()}
    assert dist == {"casual": 0.5127, "member": 15.4962}


def test_views_and_masking(star, tmp_path):
    full = [(r.day_name, r.total_rides, r.avg_trip_minutes) for r in serving.v_usage_daily_full(star).collect()]
    assert full == [("Monday", 2, 10.5), ("Saturday", 1, 0.0), ("Sunday", 2, 38.5)]
    masked = serving.masked_star(star)
    limited = [(r.day_type, r.total_rides, round(r.avg_trip_minutes, 4)) for r in serving.v_usage_daily_limited(masked).collect()]
    assert limited == [("Weekday", 2, 10.5), ("Weekend", 3, 25.6667)]
    by_name = {r.station_name: (r.lat_approx, r.lng_approx) for r in masked.dim_station_masked.collect()}
    assert by_name["B Ave"] == (40.74, -73.98)
    by_view = sorted(tuple(r) for r in serving.duration_by_user_view(serving.v_bike_ride_limited(masked)).collect())
    assert by_view == [("casual", 10.0), ("member", 26.0)]


def test_scalar_functions(spark):
    from ridemart.functions import coarsen_coordinate, mask_id

    row = spark.createDataFrame([("123456", "ab", 40.465)], "a string, b string, x double").select(
        mask_id("a").alias("a"), mask_id("b").alias("b"), coarsen_coordinate("x").alias("x"), F.bround("x", 2).alias("y")
    ).first()
    assert (row.a, row.b, row.x, row.y) == ("***456", "***ab", 40.47, 40.46)
