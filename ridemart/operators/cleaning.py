"""Row filters and projections that decide which bronze ride rows may enter the clean table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions.columns import BBOX, BoundingBox, in_bbox, is_blank_id, is_missing

# Fields a ride needs to be usable: both station names and all four coordinates.
REQUIRED_FIELDS = ["start_station_name", "end_station_name", "start_lat", "start_lng", "end_lat", "end_lng"]
COORDINATES = ["start_lat", "start_lng", "end_lat", "end_lng"]

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["blank_id", "missing_time", "end_before_start", "missing_field", "outside_area"]


def filter_station(df: DataFrame, station_name: str | None, column: str = "start_station_name") -> DataFrame:
    """Keep rides that start at ``station_name`` exactly; an empty name keeps every ride."""
    if not station_name or column not in df.columns:
        return df
    return df.where(F.col(column) == F.lit(station_name))


def drop_incomplete(df: DataFrame, cols=REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (or NaN, for floating-point columns)."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        missing = is_missing(c) if types[c] in ("double", "float") else F.col(c).isNull()
        cond = cond & ~missing
    return df.where(cond)


def endpoints_in_area(bbox: BoundingBox = BBOX) -> Column:
    """True when both ride endpoints lie inside the service area, edges included."""
    return in_bbox("start_lat", "start_lng", bbox) & in_bbox("end_lat", "end_lng", bbox)


def filter_bbox(df: DataFrame, bbox: BoundingBox = BBOX) -> DataFrame:
    """Keep rides with both endpoints inside the bounding box."""
    return df.where(endpoints_in_area(bbox))


def filter_valid_interval(df: DataFrame) -> DataFrame:
    """Keep rides that do not end before they start; zero-length rides stay."""
    return df.where(F.col("ended_at") >= F.col("started_at"))


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the keys of ``mapping`` renamed to its values, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def reject_reason(bbox: BoundingBox = BBOX) -> Column:
    """First validity rule a bronze ride row breaks, or NULL for a row the clean table accepts."""
    missing_field = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing_field = missing_field | (is_missing(c) if c in COORDINATES else F.col(c).isNull())
    return (
        F.when(is_blank_id("ride_id"), F.lit("blank_id"))
        .when(F.col("started_at").isNull() | F.col("ended_at").isNull(), F.lit("missing_time"))
        .when(F.col("ended_at") < F.col("started_at"), F.lit("end_before_start"))
        .when(missing_field, F.lit("missing_field"))
        .when(~endpoints_in_area(bbox), F.lit("outside_area"))
    )


def is_valid_ride(bbox: BoundingBox = BBOX) -> Column:
    """True for bronze ride rows that pass every validity rule.

    Written as plain conjuncts (not through ``reject_reason``) so the NULL checks and the
    coordinate bounds are pushed into the Parquet scan and can skip row groups.
    """
    cond = F.col("ride_id").isNotNull() & (F.trim("ride_id") != "")
    cond = cond & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    cond = cond & (F.col("ended_at") >= F.col("started_at"))
    cond = cond & F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull()
    for c in COORDINATES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    for lat, lng in (("start_lat", "start_lng"), ("end_lat", "end_lng")):
        cond = cond & (F.col(lat) >= bbox.lat_min) & (F.col(lat) <= bbox.lat_max)
        cond = cond & (F.col(lng) >= bbox.lng_min) & (F.col(lng) <= bbox.lng_max)
    return cond


def valid_rides(df: DataFrame, bbox: BoundingBox = BBOX) -> DataFrame:
    """Bronze ride rows that pass every validity rule."""
    return df.where(is_valid_ride(bbox))


def quarantine(df: DataFrame, bbox: BoundingBox = BBOX) -> DataFrame:
    """Rejected bronze ride rows, each with the first rule it breaks in column ``reason``."""
    return df.withColumn("reason", reject_reason(bbox)).where(F.col("reason").isNotNull())
