"""Rule-based holiday calendar: federal dates, New York extras, observance and load disagreements."""

from __future__ import annotations

import datetime

from ridemart.sources import calendar
from ridemart.sources.tables import read_table

# Federal holidays of 2024 and 2025 as published (none fell on a weekend).
FEDERAL_2024_2025 = [
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19", "2024-07-04", "2024-09-02",
    "2024-10-14", "2024-11-11", "2024-11-28", "2024-12-25",
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-05-26", "2025-06-19", "2025-07-04", "2025-09-01",
    "2025-10-13", "2025-11-11", "2025-11-27", "2025-12-25",
]


def test_federal_and_new_york_flags(spark):
    cal = calendar.holiday_calendar(calendar.date_spine(spark, "2024-01-01", "2025-12-31")).collect()
    assert len(cal) == 731
    national = sorted(r.date.isoformat() for r in cal if r.is_national_holiday == 1)
    assert national == FEDERAL_2024_2025
    new_york = sorted(r.date.isoformat() for r in cal if r.is_new_york_holiday == 1)
    assert new_york == ["2024-02-12", "2024-02-15", "2024-11-05", "2025-02-12", "2025-02-15", "2025-11-04"]


def test_weekend_holiday_flags_actual_and_observed_day(spark):
    cal = {r.date: r for r in calendar.holiday_calendar(calendar.date_spine(spark, "2026-07-01", "2026-07-06")).collect()}
    # 2026-07-04 is a Saturday: the Friday before is observed.
    assert cal[datetime.date(2026, 7, 4)].is_national_holiday == 1
    assert cal[datetime.date(2026, 7, 3)].is_national_holiday == 1
    assert cal[datetime.date(2026, 7, 6)].is_national_holiday == 0


def test_loaded_calendar_disagreements(spark, sf_small):
    loads = read_table(spark, sf_small, "holiday_loads")
    rows = calendar.holiday_load_disagreements(loads).collect()
    dates = sorted({r.date.isoformat() for r in rows})
    assert dates == ["2024-06-19", "2024-12-24"]
