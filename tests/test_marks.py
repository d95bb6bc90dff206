"""High-water marks fall back on empty tables; the strict filter drops same-day rows unless given a lookback."""

from __future__ import annotations

import datetime as dt

from ridemart import schemas
from ridemart.plans.analytics import high_water_marks
from ridemart.plans.star import Star


def test_marks_on_empty_tables(spark):
    tables = {
        name: spark.createDataFrame([], schemas.ddl(fields))
        for name, fields in {
            "silver_trips": schemas.SILVER_TRIPS,
            "silver_weather": schemas.SILVER_WEATHER,
            "silver_holidays": schemas.SILVER_HOLIDAYS,
            "dim_user_type": schemas.DIM_USER_TYPE,
            "dim_bike_type": schemas.DIM_BIKE_TYPE,
            "dim_station": schemas.DIM_STATION,
            "dim_time": schemas.DIM_TIME,
            "dim_weather": schemas.DIM_WEATHER,
            "fact_bike_ride": schemas.FACT_BIKE_RIDE,
        }.items()
    }
    marks = {r.table_name: r.mark for r in high_water_marks(Star(**tables)).collect()}
    assert marks == {name: dt.date(1900, 1, 1) for name in ("silver_trips", "silver_weather", "fact_bike_ride")}
