"""Keyed relational steps: newest row per key, surrogate keys, collapsing and size-checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.session import cut

# Dimensions up to this many rows are broadcast to every task of a join.  A dimension holds one
# row per station, date or label, so it stays far below this at any number of rides; the bound
# is still checked before each broadcast, and a larger side falls back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000

# Keys with more rows than this are cut down to their greatest row before their rows are moved.
MANY_ROWS = 100


def _desc_nulls_last(cols) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the greatest row per key in ``order`` (each column descending, NULLs lowest).

    Written as ``row_number() == 1`` so Spark inserts a partial group limit before the shuffle:
    repeated copies of one key are cut down map-side and a hot key cannot swamp one task.
    """
    w = Window.partitionBy(*keys).orderBy(*_desc_nulls_last(order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key_by_part(df: DataFrame, key: str, order: list, part: str) -> DataFrame:
    """``latest_per_key`` whose rows lie together by the column ``part``, which has no NULLs.

    Where nearly every key has all its rows in one part, as a ride has in its week, most rows are moved
    only once: to their part, and compared there.  A first pass over the keys alone finds those in several
    parts, which are compared before.  (Keys are told apart by a hash there; two that share one are
    compared before as well, which changes nothing.)
    """
    keyed = df.withColumn("_hash", F.xxhash64(key))
    spans = keyed.groupBy("_hash").agg(F.min(part).alias("first"), F.max(part).alias("last"), F.count("*").alias("n"))
    spread = cut(spans.where((F.col("first") != F.col("last")) | (F.col("n") > MANY_ROWS)).select("_hash"))
    if row_count_at_most(spread, BROADCAST_MAX_ROWS):
        found = latest_per_key(keyed.join(F.broadcast(spread), "_hash", "left_semi"), [key], order)
        rows = keyed.join(F.broadcast(spread), "_hash", "left_anti").unionByName(found)
    else:
        rows = latest_per_key(keyed, [key], order)
    return latest_per_key(rows.drop("_hash").repartition(part), [part, key], order)


def surrogate_keys(df: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Distinct values of ``key_cols`` numbered 1, 2, ... in ascending (binary) key order.

    Only the distinct keys are numbered, so the single ordered partition holds one row per
    dimension member (a station, a date, a label), never per ride.
    """
    keys = df.select(*key_cols).distinct()
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in key_cols])
    return keys.withColumn(id_col, F.row_number().over(w).cast("bigint"))


def extend_surrogate_keys(existing: DataFrame, candidates: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """New keys of ``candidates`` numbered after the largest id of ``existing``; old ids unchanged."""
    offset = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).first()[0]
    fresh = candidates.select(key_col).distinct().join(existing.select(key_col), key_col, "left_anti")
    numbered = surrogate_keys(fresh, [key_col], "_n")
    return numbered.select(key_col, (F.lit(offset).cast("bigint") + F.col("_n")).alias(id_col))


def collapse_by_key(df: DataFrame, keys: list[str], values: list[str], order: list[str]) -> DataFrame:
    """One whole row of ``values`` per key: the one greatest in ``order`` (NULLs lowest).

    ``max_by`` over structs aggregates partially before the shuffle, so a key carrying a large
    share of the rows is reduced map-side.
    """
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{v}").alias(v) for v in values])


def merge_flags(df: DataFrame, keys: list[str], flags: list[str]) -> DataFrame:
    """Logical OR of 0/1 flags across rows of the same key (1 wins over 0)."""
    return df.groupBy(*keys).agg(*[F.max(f).cast("int").alias(f) for f in flags])


def high_water_mark(df: DataFrame, col: str, default) -> Column:
    """Aggregate expression for the greatest value of ``col``, or ``default`` for an empty table."""
    return F.coalesce(F.max(col), F.lit(default))


def stack_endpoints(rides: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Both ends of every ride as station observations, from a single scan of the rides.

    Output columns: station_business_key, station_name, lat, lng, plus ``extra`` ride columns.
    """
    extra = extra or []
    start = F.struct(
        F.col("start_station_business_key").alias("station_business_key"),
        F.col("start_station_name").alias("station_name"),
        F.col("start_lat").alias("lat"),
        F.col("start_lng").alias("lng"),
    )
    end = F.struct(
        F.col("end_station_business_key").alias("station_business_key"),
        F.col("end_station_name").alias("station_name"),
        F.col("end_lat").alias("lat"),
        F.col("end_lng").alias("lng"),
    )
    return rides.select(*extra, F.inline(F.array(start, end)))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


_size_checks: dict[tuple[str, int, int], bool] = {}


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1 rows).

    Results are remembered per query plan (its semantic hash), so a dimension used by many
    queries of one session is checked once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), limit)
    if key not in _size_checks:
        _size_checks[key] = df.limit(limit + 1).count() <= limit
    return _size_checks[key]


def join_dimension(
    fact: DataFrame, dim: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join a dimension, broadcasting it only after checking it has at most ``max_rows`` rows."""
    side = F.broadcast(dim) if row_count_at_most(dim, max_rows) else dim
    return fact.join(side, on, how)
