"""Column profile of the gold tables, for the data catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ridemart.plans.star import Star
from ridemart.plans.warehouse import warehouse_star


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, NULLs, exact distinct values, least and greatest number.

    NaN is one distinct value and is left out of the range.  The range is NULL for columns that
    aren't numbers.
    """
    aggregates, rows = [F.count("*").alias("rows")], []
    for i, field in enumerate(table.schema.fields):
        number = F.lit(None).cast("double")
        if isinstance(field.dataType, NumericType):
            value = F.col(field.name).cast("double")
            number = F.when(~F.isnan(value), value)
        aggregates += [
            F.count(field.name).alias(f"filled{i}"),
            F.count_distinct(field.name).alias(f"distinct{i}"),
            F.min(number).alias(f"least{i}"),
            F.max(number).alias(f"greatest{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col("rows").alias("row_count"),
                (F.col("rows") - F.col(f"filled{i}")).alias("null_count"),
                F.col(f"distinct{i}").alias("distinct_count"),
                F.col(f"least{i}").alias("least_value"),
                F.col(f"greatest{i}").alias("greatest_value"),
            )
        )
    return table.agg(*aggregates).select(F.inline(F.array(*rows)))


def gold_column_profile(star: Star) -> DataFrame:
    """Profile of every column of the five dimensions and the ride fact."""
    gold = [name for name in star.table_names() if not name.startswith("silver_")]
    return reduce(DataFrame.union, [column_profile(getattr(star, name), name) for name in gold])


def gold_column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the warehouse's gold tables."""
    return gold_column_profile(warehouse_star(spark, data_dir))
