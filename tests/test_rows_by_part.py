"""Tables stored by month: rows go to their month once, and are written where they lie."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridemart.operators import relational
from ridemart.operators.relational import latest_per_key, latest_per_key_by_part
from ridemart.plans import serving
from ridemart.plans.warehouse import new_build

SCHEMA = "id string, v int, ride_month int"


@pytest.fixture()
def dealt_anew(monkeypatch, spark):
    """Columns of every table whose rows are spread over the partitions again before they are written."""
    seen, frame = [], type(spark.range(0))
    hint = frame.hint

    def noted(self, name, *parameters):
        if name == "rebalance":
            seen.append(set(self.columns))
        return hint(self, name, *parameters)

    monkeypatch.setattr(frame, "hint", noted)
    return seen


@pytest.mark.parametrize("most", [relational.BROADCAST_MAX_ROWS, 0])
def test_newest_rows_lie_together_by_part(spark, monkeypatch, most):
    monkeypatch.setattr(relational, "BROADCAST_MAX_ROWS", most)
    versions = [("a", 1, 1), ("a", 2, 1), ("b", 3, 1), ("b", 2, 2), ("c", None, 2), (None, 1, 2), (None, 2, 3)]
    many = [("d", n, 3) for n in range(relational.MANY_ROWS + 1)]
    single = [(f"e{n}", n, n % 4) for n in range(200)]
    df = spark.createDataFrame(versions + many + single, "id string, v int, part int").repartition(5)
    newest = latest_per_key_by_part(df, "id", ["v"], "part")
    assert newest.columns == df.columns
    assert sorted(map(str, newest.collect())) == sorted(map(str, latest_per_key(df, ["id"], ["v"]).collect()))
    assert newest.select("part", F.spark_partition_id()).distinct().count() == 4


def test_rides_are_stored_without_moving_them_again(spark, sf_small, scratch, dealt_anew):
    new_build(spark, sf_small, f"{scratch}/build")
    assert not dealt_anew


def test_rides_are_published_without_moving_them_again(spark, sf_small, scratch, dealt_anew):
    _, star = new_build(spark, sf_small, f"{scratch}/build")
    dealt_anew.clear()
    serving.publish_for_role(spark, star, f"{scratch}/published")
    assert len(dealt_anew) == 16 - len(serving.RIDE_DATASETS)
    assert not any({"trip_minutes", "end_station_id"} & columns for columns in dealt_anew)
