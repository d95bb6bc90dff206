"""Bronze audits agree with DuckDB statements of the same rules."""

from __future__ import annotations

from ridemart.plans import audit, revisions
from ridemart.sources.tables import read_table
from tests.oracle import assert_same_rows

INPUTS = ["ride_loads", "weather_fetches", "holiday_loads"]


def test_weather_audits(spark, sf_medium, scratch):
    fetches = read_table(spark, sf_medium, "weather_fetches")
    assert_same_rows(audit.weather_revisions(fetches), audit.WEATHER_REVISIONS_SQL, sf_medium, INPUTS)
    loaded = audit.weather_payload_unpack(spark, fetches, f"{scratch}/bronze_weather")
    assert_same_rows(loaded, audit.WEATHER_PAYLOAD_UNPACK_SQL, sf_medium, INPUTS)
    # A second load appends a second stamped copy and returns only its own rows.
    again = audit.weather_payload_unpack(spark, fetches, f"{scratch}/bronze_weather")
    assert again.count() == loaded.count()
    assert spark.read.parquet(f"{scratch}/bronze_weather").count() == 2 * loaded.count()


def test_ride_audits(spark, sf_medium, scratch):
    rides = read_table(spark, sf_medium, "ride_loads")
    assert_same_rows(audit.load_reconciliation(rides), audit.LOAD_RECONCILIATION_SQL, sf_medium, INPUTS)
    assert_same_rows(audit.ride_version_changes(rides), audit.RIDE_VERSION_CHANGES_SQL, sf_medium, INPUTS)
    assert_same_rows(audit.ride_quarantine(spark, rides, f"{scratch}/q"), audit.RIDE_QUARANTINE_SQL, sf_medium, INPUTS)


def test_reconciliation_laws(spark, sf_medium):
    from ridemart.plans.silver import silver_trips

    rides = read_table(spark, sf_medium, "ride_loads")
    rec = audit.load_reconciliation(rides).collect()
    assert all(r.rows_read >= r.rejected_rows for r in rec)
    assert sum(r.rides_kept for r in rec) == silver_trips(rides).count()


def test_month_figures_equal_snapshots_built_one_by_one(spark, sf_medium):
    rides = read_table(spark, sf_medium, "ride_loads")
    figures = revisions.month_figure_revisions(rides)
    assert_same_rows(figures, revisions.MONTH_FIGURE_REVISIONS_SQL, sf_medium, INPUTS)
    rows = figures.collect()
    last = max(r.snapshot_month for r in rows)
    assert all(r.final_share == 1 for r in rows if r.snapshot_month == last) and any(r.final_share != 1 for r in rows)
    assert revisions.month_figure_revisions(rides.limit(0)).collect() == []


def test_distinct_versions_are_counted_only_for_rides_of_several_loads(spark, sf_small):
    changes = audit.ride_version_changes(read_table(spark, sf_small, "ride_loads"))
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    # Expand copies every row that reaches it, so the selection must stand below it.
    assert "LeftSemi" in plan[plan.index("Expand") :], plan
