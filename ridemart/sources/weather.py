"""Unpacking weather API responses: parallel daily arrays into one row per local day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.schemas import WEATHER_MEASURES, WEATHER_UNPACKED, conform


def unpack_weather(fetches: DataFrame) -> DataFrame:
    """One row per response and day index ``i`` with the nine measures of that day.

    A response carries ``time`` (epoch seconds of its first local midnight), an exclusive
    ``time_end``, a step ``interval_seconds``, the ``utc_offset_seconds`` of its time zone and one
    array per measure.  Element ``i`` belongs to the UTC calendar date of
    ``time + i * interval_seconds + utc_offset_seconds``, i.e. the local day.  Indexes beyond the
    end or beyond any array are dropped; values are copied exactly, NaN included.
    """
    length = F.least(*[F.size(m) for m in WEATHER_MEASURES])
    exploded = fetches.select(
        "fetch_id",
        "fetched_at",
        "time",
        "time_end",
        "interval_seconds",
        "utc_offset_seconds",
        length.alias("_n"),
        F.posexplode(F.arrays_zip(*WEATHER_MEASURES)).alias("_i", "_day"),
    )
    local_second = F.col("time") + F.col("_i") * F.col("interval_seconds") + F.col("utc_offset_seconds")
    days = exploded.where(
        (F.col("_i") < F.col("_n")) & (F.col("_i") * F.col("interval_seconds") < F.col("time_end") - F.col("time"))
    ).select(
        "fetch_id",
        "fetched_at",
        F.date_from_unix_date(F.floor(local_second / 86400).cast("int")).alias("date"),
        *[F.col(f"_day.{m}").alias(m) for m in WEATHER_MEASURES],
    )
    return conform(days, WEATHER_UNPACKED)
