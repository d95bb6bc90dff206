"""Column expressions built only from Spark built-ins, so they stay inside whole-stage codegen."""

from ridemart.functions.columns import (
    BBOX,
    ORIGIN,
    coarsen_coordinate,
    day_name,
    day_type,
    elapsed_minutes,
    haversine_km,
    in_bbox,
    is_blank_id,
    is_missing,
    iso_weekday,
    mask_id,
    season,
    season_label,
    trip_minutes,
    weekend_flag,
    yyyymm,
)

__all__ = [
    "BBOX",
    "ORIGIN",
    "coarsen_coordinate",
    "day_name",
    "day_type",
    "elapsed_minutes",
    "haversine_km",
    "in_bbox",
    "is_blank_id",
    "is_missing",
    "iso_weekday",
    "mask_id",
    "season",
    "season_label",
    "trip_minutes",
    "weekend_flag",
    "yyyymm",
]
