"""Column functions on hand-picked values, including daylight-saving changes and odd inputs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ridemart.functions import columns as c


def test_durations_are_wall_clock_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame(
            [
                (dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 3, 10, 59, 900000)),
                (dt.datetime(2024, 1, 1, 10, 0, 59, 900000), dt.datetime(2024, 1, 1, 10, 1, 0, 100000)),
                (dt.datetime(2024, 1, 1, 23, 50), dt.datetime(2024, 1, 2, 0, 5)),
                (dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 9, 59)),
            ],
            "s timestamp_ntz, e timestamp_ntz",
        ).select(c.trip_minutes("s", "e").alias("m"), c.elapsed_minutes("s", "e").alias("f")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.m for r in rows] == [80, 1, 15, -1]
    assert math.isclose(rows[0].f, 80 + 59.9 / 60)
    assert math.isclose(rows[1].f, 0.2 / 60)
    assert math.isclose(rows[3].f, -1.0)


def test_calendar_parts(spark):
    days = [dt.date(2025, 9, 1), dt.date(2025, 9, 7), dt.date(2025, 12, 1), dt.date(2025, 3, 31)]
    rows = spark.createDataFrame([(d,) for d in days], "d date").select(
        c.iso_weekday("d").alias("w"),
        c.weekend_flag("d").alias("we"),
        c.season("d").alias("s"),
        c.season_label("d").alias("l"),
        c.day_name(c.iso_weekday("d")).alias("n"),
        c.yyyymm("d").alias("m"),
    ).collect()
    assert [(r.w, r.we, r.s, r.l, r.n, r.m) for r in rows] == [
        (1, 0, "autumn", "Other", "Monday", 202509),
        (7, 1, "autumn", "Other", "Sunday", 202509),
        (1, 0, "winter", "Winter", "Monday", 202512),
        (1, 0, "spring", "Other", "Monday", 202503),
    ]
    assert spark.range(1).select(c.day_name(F.lit(8)).alias("n")).first().n is None


def test_distance_and_area(spark):
    rows = spark.createDataFrame(
        [(40.750585, -73.994685), (41.0, -73.6), (None, -73.9), (float("nan"), -73.9), (40.4, -74.3000001)],
        "lat double, lng double",
    ).select(c.haversine_km("lat", "lng").alias("km"), c.in_bbox("lat", "lng").alias("inside")).collect()
    assert rows[0].km == 0.0 and rows[0].inside
    assert round(rows[1].km, 6) == 43.247672 and rows[1].inside
    assert rows[2].km is None and rows[2].inside is False
    assert rows[3].inside is False and rows[4].inside is False


def test_blank_and_missing(spark):
    rows = spark.createDataFrame([(None, None), ("", 1.0), ("  ", float("nan")), ("x", 2.0)], "id string, v double").select(
        c.is_blank_id("id").alias("b"), c.is_missing("v").alias("m")
    ).collect()
    assert [(r.b, r.m) for r in rows] == [(True, True), (True, False), (True, True), (False, False)]
