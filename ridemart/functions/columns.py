"""Scalar Column functions.

Every function takes and returns ``pyspark.sql.Column`` values and is composed only of Spark
built-ins, so Catalyst can fold, push down and code-generate them.  Ride timestamps are
wall-clock ``TIMESTAMP_NTZ`` values; durations are computed from their fields, never through a
session time zone, so a ride across a daylight-saving change keeps its wall-clock length.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BoundingBox = namedtuple("BoundingBox", "lat_min lat_max lng_min lng_max")

# Service area of the city: latitude 40.4 to 41.0, longitude -74.3 to -73.6, edges included.
BBOX = BoundingBox(40.4, 41.0, -74.3, -73.6)

# Fixed origin for distance questions (a midtown Manhattan point), as latitude, longitude.
ORIGIN = (40.750585, -73.994685)

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_minutes(start, end) -> Column:
    """Whole minutes as minute boundaries crossed: both ends truncated to the minute first.

    10:00:59.9 to 10:01:00.1 is 1 minute.  Built from calendar fields, so it is zone-free.
    """
    s, e = _col(start), _col(end)
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * 1440
        + (F.hour(e) - F.hour(s)) * 60
        + (F.minute(e) - F.minute(s))
    ).cast("bigint")


def elapsed_seconds(start, end) -> Column:
    """Exact elapsed seconds, milliseconds included, as a double (negative when end < start)."""
    interval = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), interval).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), interval) * 3600
        + F.extract(F.lit("MINUTE"), interval) * 60
        + F.extract(F.lit("SECOND"), interval)
    ).cast("double")


def elapsed_minutes(start, end) -> Column:
    """Fractional minutes between two timestamps: elapsed seconds divided by 60."""
    return elapsed_seconds(start, end) / 60.0


def yyyymm(d) -> Column:
    """Month key ``year * 100 + month`` of a date or timestamp, as an int."""
    c = _col(d)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def iso_weekday(d) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def weekend_flag(d) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return (F.weekday(_col(d)) >= 5).cast("int")


def season(d) -> Column:
    """Meteorological season name of a date: winter, spring, summer or autumn."""
    m = F.month(_col(d))
    return (
        F.when(m.isin(12, 1, 2), F.lit("winter"))
        .when(m.isin(3, 4, 5), F.lit("spring"))
        .when(m.isin(6, 7, 8), F.lit("summer"))
        .when(m.isin(9, 10, 11), F.lit("autumn"))
        .otherwise(F.lit("unknown"))
    )


def season_label(d) -> Column:
    """Three-way label used by the seasonal summary: Winter, Summer or Other."""
    m = F.month(_col(d))
    return F.when(m.isin(12, 1, 2), F.lit("Winter")).when(m.isin(6, 7, 8), F.lit("Summer")).otherwise(F.lit("Other"))


# English day names for ISO weekdays 1 (Monday) to 7 (Sunday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_name(weekday) -> Column:
    """English name of an ISO weekday number; NULL outside 1..7."""
    w = _col(weekday)
    expr = F.when(w == 1, F.lit(DAY_NAMES[0]))
    for number, name in enumerate(DAY_NAMES[1:], start=2):
        expr = expr.when(w == number, F.lit(name))
    return expr


def day_type(is_weekend) -> Column:
    """'Weekend' when the flag is 1, else 'Weekday'."""
    return F.when(_col(is_weekend) == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def haversine_km(lat, lng, lat0=ORIGIN[0], lng0=ORIGIN[1]) -> Column:
    """Great-circle distance in km between (lat, lng) and an origin (literals or columns).

    The asin argument is capped at 1 so rounding can never produce NaN; a NULL input stays NULL.
    """
    la, ln = F.radians(_col(lat)), F.radians(_col(lng))
    la0 = F.radians(lat0 if isinstance(lat0, Column) else F.lit(float(lat0)))
    ln0 = F.radians(lng0 if isinstance(lng0, Column) else F.lit(float(lng0)))
    h = F.pow(F.sin((la - la0) / 2), 2) + F.cos(la0) * F.cos(la) * F.pow(F.sin((ln - ln0) / 2), 2)
    root = F.sqrt(h)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return 2 * EARTH_RADIUS_KM * F.asin(capped)


def mask_id(id_col, keep: int = 3) -> Column:
    """'***' followed by the last ``keep`` characters (the whole value when shorter)."""
    return F.concat(F.lit("***"), F.right(_col(id_col), F.lit(keep)))


def coarsen_coordinate(x, digits: int = 2) -> Column:
    """Round a coordinate to ``digits`` decimals: scale, round half to even, unscale."""
    scale = float(10**digits)
    return F.rint(_col(x) * scale) / scale


def is_blank_id(id_col) -> Column:
    """True when an id is NULL or empty after trimming spaces."""
    c = _col(id_col)
    return c.isNull() | (F.trim(c) == "")


def is_missing(x) -> Column:
    """True when a value is NULL, or NaN for floating-point columns."""
    c = _col(x)
    return c.isNull() | F.isnan(c)


def in_bbox(lat, lng, bbox: BoundingBox = BBOX) -> Column:
    """True when the point lies in the box, edges included; NULL and NaN are outside."""
    la, ln = _col(lat), _col(lng)
    inside = la.between(bbox.lat_min, bbox.lat_max) & ln.between(bbox.lng_min, bbox.lng_max)
    return F.coalesce(inside, F.lit(False))
