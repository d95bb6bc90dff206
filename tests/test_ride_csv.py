"""Landed ride files with quotes, line breaks and byte-order marks, against Python's csv module."""

from __future__ import annotations

import csv
import datetime
import io
import random

import pytest
from ridemart.sources.calendar import holiday_calendar

HEADER = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id", "end_station_name",
    "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", *[f"extra{i}" for i in range(30)],
]


def landed(spark, body: str):
    row = ("a.zip/r.csv", "a.zip", "r.csv", datetime.datetime(2025, 1, 1), body)
    return spark.createDataFrame([row], "path string, archive string, member string, landed_at timestamp, body string")


def test_new_years_day_observed_in_the_year_before(spark):
    dates = spark.createDataFrame([(datetime.date(2027, 12, 31),), (datetime.date(2027, 12, 30),)], "date date")
    assert {r.date.day: r.is_national_holiday for r in holiday_calendar(dates).collect()} == {31: 1, 30: 0}
