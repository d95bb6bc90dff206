"""Table sinks: full replaces, month-partitioned appends, partition overwrites and CSV exports.

Partitioned writes ask Spark to *rebalance* rows by the partition column: adaptive execution
then splits a heavy month into several evenly sized files and merges small ones, so one busy
month never lands in a single task and quiet months do not scatter into tiny files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions.columns import yyyymm

MONTH_COLUMN = "yyyymm"


def _layout(df: DataFrame, partition_by: str | None, sort_by: list[str] | None, together: bool = False) -> DataFrame:
    if partition_by and not together:
        df = df.hint("rebalance", partition_by)
    if sort_by or partition_by:
        df = df.sortWithinPartitions(*([partition_by] if partition_by else []), *(sort_by or []))
    return df


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None, sort_by: list[str] | None = None, together: bool = False
) -> None:
    """Full refresh: replace the table at ``path`` with ``df``.

    ``together`` says that the rows lie together by ``partition_by`` already; they are written where they are.
    """
    writer = _layout(df, partition_by, sort_by, together).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, sort_by: list[str] | None = None) -> None:
    """Rewrite only the partitions of ``path`` that receive rows from ``df``; others stay."""
    (
        _layout(df, partition_by, sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def clear_partition(spark, path: str, partition_by: str, value, schema) -> None:
    """Replace one partition of a table with no rows (a partition left empty by an upsert)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def append_partitioned(df: DataFrame, path: str, partition_by: str, sort_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``, partitioned by ``partition_by``."""
    _layout(df, partition_by, sort_by).write.mode("append").partitionBy(partition_by).parquet(path)


def bronze_append(
    df: DataFrame,
    path: str,
    time_col: str = "started_at",
    sort_cols: list[str] | None = None,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Stamp a load time and append to a bronze table partitioned by month of ``time_col``.

    Returns the stamped rows as written (without the month column).
    """
    stamped = df.withColumn("_ingested_at", ingested_at if ingested_at is not None else F.current_timestamp())
    append_partitioned(stamped.withColumn(MONTH_COLUMN, yyyymm(time_col)), path, MONTH_COLUMN, sort_cols)
    return stamped


def csv_export(df: DataFrame, path: str, options: dict | None = None, single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header, replacing what ``path`` held.

    ``single_file`` writes one file (for bounded extracts such as one station's month) of what
    many tasks have made; otherwise each task writes its own part, each with the header.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**{"header": "true", **(options or {})}).csv(path)
