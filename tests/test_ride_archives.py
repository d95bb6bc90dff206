"""Ride ZIPs to the clean table: odd CSV texts, versions by landing time, columns of newer files."""

from __future__ import annotations

import csv
import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F
from ridemart.sources.tables import read_table
from ridemart.streaming import archives

FEED = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id", "end_station_name",
        "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual"]


def zipped(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as opened:
        for name, text in members.items():
            opened.writestr(name, text)
    return out.getvalue()


def ride(ride_id: str, minutes: int, station: str = "S", **more) -> dict:
    """A made-up ride for these tests."""
    values = [ride_id, "classic_bike", "2025-01-05 10:00:00.000", f"2025-01-05 10:{minutes:02d}:00.000", station, "6450.10",
              "E", "2", "40.75", "-73.99", "40.76", "-73.98", "member"]
    return dict(zip(FEED, values)) | more


def member(rides: list[dict], quoting: int = csv.QUOTE_MINIMAL, mark: str = "") -> str:
    out = io.StringIO()
    writer = csv.DictWriter(out, list(rides[0]), quoting=quoting)
    writer.writeheader()
    writer.writerows(rides)
    return mark + out.getvalue()


def landed(spark, rows: list[tuple[str, int, bytes]]):
    stamped = [(name, datetime.datetime(2025, 2, day, tzinfo=datetime.timezone.utc), content) for name, day, content in rows]
    return spark.createDataFrame(stamped, "archive string, landed_at timestamp, content binary")


def test_job_equals_plain_python(spark, sf_small):
    best = {}
    for row in read_table(spark, sf_small, "ride_archives").collect():
        with zipfile.ZipFile(io.BytesIO(row.content)) as opened:
            for name in opened.namelist():
                if name.endswith(".csv"):
                    for r in csv.DictReader(io.StringIO(opened.read(name).decode("utf-8-sig"), newline="")):
                        places = [r[c] for c in ("start_lat", "start_lng", "end_lat", "end_lng")]
                        needed = [r["ride_id"].strip(" "), r["started_at"], r["ended_at"], r["start_station_name"], r["end_station_name"]]
                        if not all(needed) or r["ended_at"] < r["started_at"] or not all(p and p != "NaN" for p in places):
                            continue
                        lat, lng = [float(p) for p in places[::2]], [float(p) for p in places[1::2]]
                        if min(lat) < 40.4 or max(lat) > 41.0 or min(lng) < -74.3 or max(lng) > -73.6:
                            continue
                        order = (row.landed_at, r["ended_at"], r["end_station_id"], r["start_station_id"], r.get("rental_channel") or "")
                        best[r["ride_id"]] = max(best.get(r["ride_id"], order), order)
    for _ in range(2):
        table = archives.ride_zip_upsert_job(spark, sf_small)
        ended = F.date_format("ended_at", "yyyy-MM-dd HH:mm:ss.SSS").alias("ended")
        found = {r.ride_id: (r.ended, r.key, r.channel or "") for r in table.select(
            "ride_id", ended, F.col("end_station_business_key").alias("key"), F.col("rental_channel").alias("channel")).collect()}
        assert found == {k: (v[1], v[2], v[4]) for k, v in best.items()}
        assert table.count() == len(best)
