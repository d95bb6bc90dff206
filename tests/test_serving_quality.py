"""Masked tables, wide views, publishing and data-quality checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridemart.plans import quality, serving
from ridemart.plans.analytics import duration_by_user
from ridemart.plans.warehouse import warehouse_star
from tests.oracle import assert_same_rows

INPUTS = ["ride_loads", "weather_fetches", "holiday_loads"]


@pytest.fixture(scope="module")
def built(spark, sf_medium):
    return warehouse_star(spark, sf_medium)


@pytest.fixture(scope="module")
def masked(spark, built):
    import tempfile

    return serving.write_masked(spark, built, tempfile.mkdtemp(prefix="ridemart-masked-"))


def test_masked_and_views_match_statements(built, masked, sf_medium):
    cases = [
        (masked.fact_bike_ride_masked, serving.FACT_BIKE_RIDE_MASKED_SQL),
        (masked.dim_station_masked, serving.DIM_STATION_MASKED_SQL),
        (masked.dim_time_masked, serving.DIM_TIME_MASKED_SQL),
        (serving.v_bike_ride_full(built), serving.V_BIKE_RIDE_FULL_SQL),
        (serving.v_bike_ride_limited(masked), serving.V_BIKE_RIDE_LIMITED_SQL),
        (serving.v_usage_daily_full(built), serving.V_USAGE_DAILY_FULL_SQL),
        (serving.v_usage_daily_limited(masked), serving.V_USAGE_DAILY_LIMITED_SQL),
        (serving.duration_by_user_view(serving.v_bike_ride_full(built)), serving.DURATION_BY_USER_VIEW_SQL),
    ]
    for df, sql in cases:
        assert_same_rows(df, sql, sf_medium, INPUTS)


def test_full_and_limited_views_agree(built, masked):
    full = sorted(serving.duration_by_user_view(serving.v_bike_ride_full(built)).collect())
    limited = sorted(serving.duration_by_user_view(serving.v_bike_ride_limited(masked)).collect())
    direct = sorted(duration_by_user(built).collect())
    assert full == limited == direct
    total_full = serving.v_usage_daily_full(built).agg(F.sum("total_rides")).first()[0]
    total_limited = serving.v_usage_daily_limited(masked).agg(F.sum("total_rides")).first()[0]
    assert total_full == total_limited == built.fact_bike_ride.count()


def test_publish_keeps_identifiers_out_of_limited_root(spark, built, scratch):
    report = serving.publish_for_role(spark, built, scratch).collect()
    assert len(report) == 16
    counts = {(r.role, r.dataset): r.row_count for r in report}
    assert counts[("analyst_full", "fact_bike_ride")] == counts[("analyst_limited", "fact_bike_ride_masked")]
    for dataset in serving.ROLE_DATASETS[serving.LIMITED_ROLE]:
        published = serving.open_published(spark, scratch, "analyst_limited", dataset)
        assert not set(published.columns) & {"ride_id", "started_at", "ended_at", "station_business_key"}
        assert published.count() == counts[("analyst_limited", dataset)]


def test_checks_match_statements_and_pass(built, sf_medium):
    cases = [
        (quality.check_not_null(built), quality.CHECK_NOT_NULL_SQL),
        (quality.check_unique(built), quality.CHECK_UNIQUE_SQL),
        (quality.check_foreign_keys(built), quality.CHECK_FOREIGN_KEYS_SQL),
        (quality.warehouse_tests(built), quality.WAREHOUSE_TESTS_SQL),
        (quality.warehouse_smoke_check(built), quality.WAREHOUSE_SMOKE_CHECK_SQL),
    ]
    for df, sql in cases:
        assert_same_rows(df, sql, sf_medium, INPUTS)
    quality.enforce(quality.warehouse_tests(built), "failures", ["table_name", "column_name", "test"])


def test_checks_catch_planted_faults(spark, built):
    from ridemart.plans.star import Star

    fields = {name: getattr(built, name) for name in Star.table_names()}
    # A duplicated station id, a NULL date key and an orphan user type, planted for the test.
    dup = built.dim_station.limit(1)
    fields["dim_station"] = built.dim_station.unionByName(dup)
    fact = built.fact_bike_ride
    fields["fact_bike_ride"] = fact.limit(1).withColumn("start_date_id", F.lit(None).cast("bigint")).unionByName(
        fact.limit(1).withColumn("user_type_id", F.lit(999999).cast("bigint"))
    )
    planted = Star(**fields)
    assert {r.column_name: r.duplicated_values for r in quality.check_unique(planted).collect()}["station_id"] == 1
    assert {(r.table_name, r.column_name): r.null_count for r in quality.check_not_null(planted).collect()}[
        ("fact_bike_ride", "start_date_id")
    ] == 1
    assert {r.column_name: r.orphan_rows for r in quality.check_foreign_keys(planted).collect()}["user_type_id"] == 1
    with pytest.raises(quality.DataQualityError):
        quality.enforce(quality.check_unique(planted), "duplicated_values", ["table_name", "column_name"])


def test_blank_id_gate_counts_empty_and_null_only(spark, sf_medium):
    rows = quality.check_ride_id_not_blank_job(spark, sf_medium).collect()
    assert rows[0].check_name == "ride_id_not_blank"
    from tests.oracle import duckdb_rows

    _, expected = duckdb_rows(quality.CHECK_RIDE_ID_NOT_BLANK_SQL, sf_medium, ["ride_loads"])
    assert rows[0].violations == expected[0][1] > 0
    with pytest.raises(quality.DataQualityError):
        quality.enforce(quality.check_ride_id_not_blank_job(spark, sf_medium), "violations", ["check_name"])


def test_limited_views_leave_written_tables_alone(spark, sf_small):
    first = serving.v_usage_daily_limited_job(spark, sf_small)
    second = serving.v_usage_daily_limited_job(spark, sf_small)
    assert sorted(first.collect()) == sorted(second.collect())
    assert serving.v_bike_ride_limited_job(spark, sf_small).count() == serving.fact_bike_ride_masked_job(spark, sf_small).count()
