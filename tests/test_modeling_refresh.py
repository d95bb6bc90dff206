"""Demand models agree with brute-force fits and beat naive forecasts; the refresh runs end to end."""

from __future__ import annotations

import numpy as np
import pytest

from ridemart.plans import modeling, refresh
from ridemart.plans.quality import DataQualityError
from ridemart.plans.refresh import gold_refresh
from ridemart.plans.warehouse import warehouse_star


def test_regression_equals_numpy_least_squares(spark, sf_medium):
    star = warehouse_star(spark, sf_medium)
    got = {r.term: r.coefficient for r in modeling.weather_effect_regression(star).collect()}
    days = modeling.daily_design(star).toPandas()
    x = np.column_stack([np.ones(len(days))] + [days[t].astype(float) for t in modeling.REGRESSION_TERMS])
    expected, *_ = np.linalg.lstsq(x, days["rides"].astype(float), rcond=None)
    for term, value in zip(["intercept", *modeling.REGRESSION_TERMS], expected):
        assert abs(got[term] - value) <= 1e-6 * max(1.0, abs(value))
    # The days are those inside the ride span with complete weather and a calendar row.
    assert days["date"].min() >= star.silver_trips.agg({"ride_date": "min"}).first()[0]


def test_demand_forecast_beats_naive_on_held_out_days(spark, sf_medium):
    star = warehouse_star(spark, sf_medium)
    held_out = modeling.daily_demand_model(star).toPandas()
    assert len(held_out) > 20
    model_mae = held_out["abs_error"].mean()
    naive_mae = (held_out["naive_forecast_rides"] - held_out["actual_rides"]).abs().mean()
    assert model_mae < naive_mae


def test_gold_refresh_runs_and_reports(spark, sf_small, scratch):
    report = {(r.stage, r.name): r for r in gold_refresh(spark, sf_small, root=scratch).collect()}
    assert report[("build", "fact_bike_ride")].row_count == report[("build", "silver_trips")].row_count
    assert all(r.failures == 0 for (stage, _), r in report.items() if stage == "test")
    assert sum(1 for stage, _ in report if stage == "publish") == 16
    tested = warehouse_star(spark, sf_small, root=scratch)
    assert tested.fact_bike_ride.count() == report[("build", "fact_bike_ride")].row_count


def test_build_that_fails_its_tests_is_not_served(spark, sf_small, scratch, monkeypatch):
    before = warehouse_star(spark, sf_small, root=scratch).location
    failing = "'fact_bike_ride' as table_name, 'ride_id' as column_name, 'unique' as test, 1L as failures"
    monkeypatch.setattr(refresh, "warehouse_tests", lambda star: spark.range(1).selectExpr(*failing.split(", ")))
    with pytest.raises(DataQualityError):
        gold_refresh(spark, sf_small, root=scratch)
    assert warehouse_star(spark, sf_small, root=scratch).location == before
