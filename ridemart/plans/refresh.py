"""The scheduled warehouse refresh: silver, dimensions, fact, the tests, then serving datasets."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ridemart.plans.quality import enforce, warehouse_smoke_check, warehouse_tests
from ridemart.plans.serving import publish_for_role, published_root
from ridemart.plans.warehouse import make_current, new_build, warehouse_home


def gold_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild silver and gold from the inputs in ``data_dir``, run the warehouse tests and publish
    the serving datasets.

    Raises when a test fails; the build before then stays the current one.  Returns one row per
    step output: (stage, name, row_count, failures, seconds), where ``seconds`` is the wall time
    of the stage that produced the row.
    """
    rows = []
    t0 = time.time()
    home = warehouse_home(spark, data_dir, root)
    version, star = new_build(spark, data_dir, home)
    build_seconds = time.time() - t0
    for r in warehouse_smoke_check(star).collect():
        rows.append(("build", r.table_name, r.row_count, 0, build_seconds))
    t0 = time.time()
    tests = enforce(warehouse_tests(star), "failures", ["table_name", "column_name", "test"]).collect()
    test_seconds = time.time() - t0
    for r in tests:
        rows.append(("test", f"{r.test}:{r.table_name}.{r.column_name}", None, r.failures, test_seconds))
    t0 = time.time()
    published = publish_for_role(spark, star, published_root(spark, data_dir, root)).collect()
    publish_seconds = time.time() - t0
    for r in published:
        rows.append(("publish", f"{r.role}/{r.dataset}", r.row_count, 0, publish_seconds))
    make_current(spark, home, version)
    return spark.createDataFrame(
        rows, "stage string, name string, row_count bigint, failures bigint, seconds double"
    )


def gold_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled refresh of the warehouse for the inputs in ``data_dir``."""
    return gold_refresh(spark, data_dir)
