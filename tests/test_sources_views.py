"""SQL over registered views, and the optional start-station key."""

from __future__ import annotations

from ridemart.plans import serving
from ridemart.plans.star import fact_bike_ride
from ridemart.plans.warehouse import warehouse_star


def test_sql_over_registered_views(spark, sf_small):
    star = warehouse_star(spark, sf_small)
    names = serving.register_views(star)
    assert "v_bike_ride_full" in names
    via_sql = spark.sql(
        "SELECT user_type_name, avg(trip_minutes) AS avg_trip_minutes FROM v_bike_ride_full GROUP BY user_type_name"
    )
    assert sorted(map(tuple, via_sql.collect())) == sorted(
        map(tuple, serving.duration_by_user_view(serving.v_bike_ride_full(star)).collect())
    )


def test_fact_can_carry_the_start_station(spark, sf_small):
    star = warehouse_star(spark, sf_small)
    fact = fact_bike_ride(
        star.silver_trips, star.dim_time, star.dim_station, star.dim_user_type, star.dim_bike_type, star.dim_weather,
        with_start_station=True,
    )
    assert fact.columns[2] == "start_station_id"
    assert fact.count() == star.fact_bike_ride.count()
    assert fact.where("start_station_id IS NULL").count() == 0
