"""Data-quality checks: each returns a small DataFrame of violation counts.

Checks never stop a query by themselves; ``enforce`` turns a check result into a failure.  Load
and refresh jobs call it, so a bad load or refresh is marked failed once its counts are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators.relational import join_dimension
from ridemart.plans.star import Star, star_sql
from ridemart.plans.warehouse import warehouse_star
from ridemart.sources.tables import RIDE_LOADS, read_table


class DataQualityError(RuntimeError):
    """A data-quality check found violations."""


def enforce(result: DataFrame, count_col: str, label_cols: list[str]) -> DataFrame:
    """Collect a (small) check result and raise when any ``count_col`` is above zero.

    Returns the collected result as a new DataFrame, so it is not computed twice.
    """
    rows = result.collect()
    failed = [r for r in rows if (r[count_col] or 0) > 0]
    if failed:
        detail = ", ".join(f"{'.'.join(str(r[c]) for c in label_cols)}={r[count_col]}" for r in failed)
        raise DataQualityError(f"data-quality check failed: {detail}")
    return result.sparkSession.createDataFrame(rows, result.schema)


def check_ride_id_not_blank(ride_loads: DataFrame) -> DataFrame:
    """Load gate: bronze rows whose ride_id is NULL or exactly '' (spaces alone are not empty)."""
    blank = F.col("ride_id").isNull() | (F.col("ride_id") == "")
    return ride_loads.agg(F.lit("ride_id_not_blank").alias("check_name"), F.count_if(blank).alias("violations"))


def gate_blank_ids(ride_loads: DataFrame, fail: bool = False) -> DataFrame:
    """The row of ``check_ride_id_not_blank``; with ``fail``, raise when it counts any violation."""
    result = check_ride_id_not_blank(ride_loads)
    return enforce(result, "violations", ["check_name"]) if fail else result


CHECK_RIDE_ID_NOT_BLANK_SQL = (
    "SELECT 'ride_id_not_blank' AS check_name, count(*) FILTER (WHERE ride_id IS NULL OR ride_id = '') AS violations "
    "FROM ride_loads"
)

# The warehouse's not-null assertions, as (table, column).
NOT_NULL_TESTS = [
    ("silver_trips", "ride_id"),
    ("silver_weather", "date"),
    ("silver_holidays", "date"),
    ("dim_time", "time_id"),
    ("dim_weather", "weather_id"),
    ("dim_station", "station_id"),
    ("fact_bike_ride", "start_date_id"),
    ("fact_bike_ride", "end_station_id"),
]

# The warehouse's uniqueness assertions, as (table, column).
UNIQUE_TESTS = [
    ("silver_trips", "ride_id"),
    ("silver_weather", "date"),
    ("silver_holidays", "date"),
    ("dim_time", "time_id"),
    ("dim_weather", "weather_id"),
    ("dim_station", "station_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(star: Star) -> DataFrame:
    """NULL counts of the eight not-null assertions."""
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_TESTS:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = getattr(star, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        frames.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("null_count")
                            )
                            for c in columns
                        ]
                    )
                )
            )
        )
    return _union(frames)


CHECK_NOT_NULL_SQL = star_sql(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
        for t, c in NOT_NULL_TESTS
    )
)


def check_unique(star: Star) -> DataFrame:
    """Number of distinct non-NULL values occurring more than once, per uniqueness assertion."""
    frames = []
    for table, column in UNIQUE_TESTS:
        dupes = (
            getattr(star, table)
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .count()
            .where(F.col("count") > 1)
            .agg(F.count("*").alias("duplicated_values"))
        )
        frames.append(dupes.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "duplicated_values"))
    return _union(frames)


CHECK_UNIQUE_SQL = star_sql(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM (SELECT {c} FROM {t} "
        f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS duplicated_values"
        for t, c in UNIQUE_TESTS
    )
)

# Fact key -> (dimension, dimension key).
FOREIGN_KEYS = [
    ("start_date_id", "dim_time", "time_id"),
    ("end_station_id", "dim_station", "station_id"),
    ("user_type_id", "dim_user_type", "user_type_id"),
    ("bike_type_id", "dim_bike_type", "bike_type_id"),
    ("weather_id", "dim_weather", "weather_id"),
]


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact rows whose non-NULL key has no dimension row, per key, from one pass over the fact."""
    rides = star.fact_bike_ride.select(*[fk for fk, _, _ in FOREIGN_KEYS])
    for fk, dim, key in FOREIGN_KEYS:
        keys = getattr(star, dim).select(F.col(key).alias(fk), F.lit(True).alias(f"_in_{fk}"))
        rides = join_dimension(rides, keys, fk, "left")
    counts = rides.agg(
        *[F.count_if(F.col(fk).isNotNull() & F.col(f"_in_{fk}").isNull()).alias(fk) for fk, _, _ in FOREIGN_KEYS]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(fk).alias("column_name"), F.lit(dim).alias("dimension"), F.col(fk).alias("orphan_rows"))
                    for fk, dim, _ in FOREIGN_KEYS
                ]
            )
        )
    )


CHECK_FOREIGN_KEYS_SQL = star_sql(
    " UNION ALL ".join(
        f"SELECT '{fk}' AS column_name, '{dim}' AS dimension, count(*) AS orphan_rows FROM fact_bike_ride f "
        f"WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {key} FROM {dim})"
        for fk, dim, key in FOREIGN_KEYS
    )
)


def warehouse_tests(star: Star) -> DataFrame:
    """All fourteen not-null and uniqueness tests with their failure counts."""
    nn = check_not_null(star).select("table_name", "column_name", F.lit("not_null").alias("test"), F.col("null_count").alias("failures"))
    un = check_unique(star).select(
        "table_name", "column_name", F.lit("unique").alias("test"), F.col("duplicated_values").alias("failures")
    )
    return nn.unionByName(un)


WAREHOUSE_TESTS_SQL = star_sql(
    " UNION ALL ".join(
        [
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS test, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"
            for t, c in NOT_NULL_TESTS
        ]
        + [
            f"SELECT '{t}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
            f"GROUP BY {c} HAVING count(*) > 1))"
            for t, c in UNIQUE_TESTS
        ]
    )
)


def warehouse_smoke_check(star: Star) -> DataFrame:
    """Row count of every silver and gold table."""
    frames = [
        getattr(star, name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in Star.table_names()
    ]
    return _union(frames)


WAREHOUSE_SMOKE_CHECK_SQL = star_sql(
    " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in Star.table_names())
)


def check_ride_id_not_blank_job(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Count bronze ride rows with a NULL or empty ride_id; with ``fail``, raise when there are any."""
    return gate_blank_ids(read_table(spark, data_dir, RIDE_LOADS), fail)


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null assertions on the warehouse; raise when any finds NULLs."""
    return enforce(check_not_null(warehouse_star(spark, data_dir)), "null_count", ["table_name", "column_name"])


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness assertions on the warehouse; raise when any finds duplicates."""
    return enforce(check_unique(warehouse_star(spark, data_dir)), "duplicated_values", ["table_name", "column_name"])


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan fact keys per dimension; raise when any exist."""
    return enforce(check_foreign_keys(warehouse_star(spark, data_dir)), "orphan_rows", ["column_name"])


def warehouse_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh's closing test run; raise (failing the refresh) when any test fails."""
    return enforce(warehouse_tests(warehouse_star(spark, data_dir)), "failures", ["table_name", "column_name", "test"])


def warehouse_smoke_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every silver and gold table after a refresh."""
    return warehouse_smoke_check(warehouse_star(spark, data_dir))
