"""Warehouse models and questions agree with independent DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from ridemart.plans import analytics as qa
from ridemart.plans import silver, star
from ridemart.plans.warehouse import warehouse_star
from tests.oracle import assert_same_rows

INPUTS = ["ride_loads", "weather_fetches", "holiday_loads"]

MODELS = [
    ("silver_trips", silver.SILVER_TRIPS_SQL),
    ("silver_weather", silver.SILVER_WEATHER_SQL),
    ("silver_holidays", silver.SILVER_HOLIDAYS_SQL),
    ("dim_user_type", star.DIM_USER_TYPE_SQL),
    ("dim_bike_type", star.DIM_BIKE_TYPE_SQL),
    ("dim_station", star.DIM_STATION_SQL),
    ("dim_time", star.DIM_TIME_SQL),
    ("dim_weather", star.DIM_WEATHER_SQL),
    ("fact_bike_ride", star.FACT_BIKE_RIDE_SQL),
]

QUESTIONS = [
    (qa.rides_by_temperature, qa.RIDES_BY_TEMPERATURE_SQL),
    (qa.rides_by_rain, qa.RIDES_BY_RAIN_SQL),
    (qa.rides_by_snowfall, qa.RIDES_BY_SNOWFALL_SQL),
    (qa.rides_by_user_weather, qa.RIDES_BY_USER_WEATHER_SQL),
    (qa.rides_by_weather_code, qa.RIDES_BY_WEATHER_CODE_SQL),
    (qa.duration_by_weather, qa.DURATION_BY_WEATHER_SQL),
    (qa.distance_by_weather, qa.DISTANCE_BY_WEATHER_SQL),
    (qa.duration_by_user, qa.DURATION_BY_USER_SQL),
    (qa.distance_by_user, qa.DISTANCE_BY_USER_SQL),
    (qa.usage_by_weekday, qa.USAGE_BY_WEEKDAY_SQL),
    (qa.rides_by_holiday_user, qa.RIDES_BY_HOLIDAY_USER_SQL),
    (qa.seasonal_summary, qa.SEASONAL_SUMMARY_SQL),
    (qa.holiday_effect_by_user, qa.HOLIDAY_EFFECT_BY_USER_SQL),
    (qa.hourly_profile, qa.HOURLY_PROFILE_SQL),
    (qa.daily_kpis, qa.DAILY_KPIS_SQL),
    (qa.monthly_user_mix, qa.MONTHLY_USER_MIX_SQL),
    (qa.rain_bucket_daily_rides, qa.RAIN_BUCKET_DAILY_RIDES_SQL),
    (qa.temperature_band_daily_rides, qa.TEMPERATURE_BAND_DAILY_RIDES_SQL),
    (qa.station_daily_departures, qa.STATION_DAILY_DEPARTURES_SQL),
    (qa.station_daily_flow, qa.STATION_DAILY_FLOW_SQL),
    (qa.station_name_conflicts, qa.STATION_NAME_CONFLICTS_SQL),
    (qa.weather_coverage_gaps, qa.WEATHER_COVERAGE_GAPS_SQL),
    (qa.calendar_coverage_gaps, qa.CALENDAR_COVERAGE_GAPS_SQL),
    (qa.high_water_marks, qa.HIGH_WATER_MARKS_SQL),
]


@pytest.fixture(scope="module")
def built(spark, sf_medium):
    return warehouse_star(spark, sf_medium)


@pytest.mark.parametrize("name,sql", MODELS, ids=[m[0] for m in MODELS])
def test_model_matches_statement(built, sf_medium, name, sql):
    assert_same_rows(getattr(built, name), sql, sf_medium, INPUTS)


@pytest.mark.parametrize("question,sql", QUESTIONS, ids=[q[0].__name__ for q in QUESTIONS])
def test_question_matches_statement(built, sf_medium, question, sql):
    assert_same_rows(question(built), sql, sf_medium, INPUTS)
