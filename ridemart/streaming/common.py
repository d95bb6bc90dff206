"""Shared pieces of the streaming jobs: stream sources and the run-until-caught-up trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemart.session import table_path

# Most bytes of landed files that one micro-batch takes (one file at least).
BATCH_BYTES = 8 << 30


def parquet_table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the landed Parquet files of table ``name`` in ``data_dir`` (oldest first)."""
    path = table_path(data_dir, name)
    # A file stream takes a folder or a pattern; as a pattern, the path serves a single file as well.
    pattern = f"{path[:-1]}[{path[-1]}]"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    return stream.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process every available input, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
