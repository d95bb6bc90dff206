"""Reading the warehouse's input tables (one Parquet dataset per table) from a data folder."""

from __future__ import annotations

import functools
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.session import table_path

# Input tables of the warehouse.
RIDE_LOADS = "ride_loads"
RIDE_FILES = "ride_files"
WEATHER_FETCHES = "weather_fetches"
HOLIDAY_LOADS = "holiday_loads"
RIDE_ARCHIVES = "ride_archives"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this library's source files, so outputs built by other code are never reused."""
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        h.update(str(path.relative_to(root)).encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


def input_files(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """Path, length and modification time of every file of the given input tables.

    The listing is read through Spark's ``binaryFile`` source without file contents (one small
    job for all tables), so it works on any file system the cluster can read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(data_dir, name) for name in sorted(names)])
        .select("path", "length", "modificationTime")
    )


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Digest of the given input tables' file paths, sizes and modification times.

    A refresh keyed by this digest is rebuilt whenever one of its inputs or the library's code
    changes.
    """
    row = input_files(spark, data_dir, names).agg(
        F.count("*").alias("files"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest"),
    ).first()
    key = f"{sorted(names)}:{row['files']}:{row['digest']}:{code_digest()}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]
