"""Load-by-load refreshes agree with literal replays, and compaction and history follow their rules."""

from __future__ import annotations

from pyspark.sql import functions as F
from ridemart.operators.relational import extend_surrogate_keys, surrogate_keys
from ridemart.operators.cleaning import valid_rides
from ridemart.functions.columns import yyyymm
from ridemart.plans import replay
from ridemart.plans.silver import SILVER_TRIPS_SQL, silver_trips
from ridemart.sources.tables import read_table
from tests.oracle import assert_same_rows, normalized

INPUTS = ["ride_loads", "weather_fetches", "holiday_loads"]


def _rows(df):
    return normalized(df.collect())


def test_upsert_replay_reads_its_source_once_for_all_loads(spark, sf_small, scratch):
    rides = read_table(spark, sf_small, "ride_loads")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    first_loads = [r[0] for r in rides.groupBy("load_id").agg(F.min("_ingested_at").alias("t")).orderBy("t").limit(5).collect()]
    some = rides.where(F.col("load_id").isin(first_loads)).localCheckpoint()
    result = replay.trips_upsert_replay(spark, some.mapInArrow(counted, some.schema), f"{scratch}/trips")
    assert _rows(result) == _rows(silver_trips(some))
    # Once to find the loads, and once to lay out their rows.
    assert read.value == 2 * some.count()


def test_stable_ids_equal_load_by_load_numbering(spark, sf_small):
    rides = read_table(spark, sf_small, "ride_loads").cache()
    result = replay.stable_dimension_ids(rides)
    assert_same_rows(result, replay.STABLE_DIMENSION_IDS_SQL, sf_small, INPUTS)
    loads = rides.groupBy("load_id").agg(F.max("_ingested_at").alias("t")).orderBy("t", "load_id").collect()
    ids = None
    for load in loads:
        valid = valid_rides(rides.where(F.col("load_id") == load.load_id))
        keys = valid.select(F.coalesce("start_station_id", F.lit("")).alias("k")).union(
            valid.select(F.coalesce("end_station_id", F.lit("")).alias("k"))
        )
        if ids is None:
            ids = surrogate_keys(keys, ["k"], "id") if keys.count() else None
        else:
            ids = ids.unionByName(extend_surrogate_keys(ids, keys, "k", "id"))
        if ids is not None:
            ids = spark.createDataFrame(ids.collect(), ids.schema)
    got = sorted((r.station_business_key, r.station_id) for r in result.collect())
    assert got == sorted((r.k, r.id) for r in ids.collect())


def test_station_history_matches_statement(spark, sf_small):
    trips = silver_trips(read_table(spark, sf_small, "ride_loads"))
    assert_same_rows(replay.station_history(trips), replay.STATION_HISTORY_SQL, sf_small, INPUTS)


def test_station_history_name_going_x_y_x(spark):
    import datetime

    # Made-up observations of one station renamed and renamed back.
    rows = []
    for day, name in [(1, "X"), (2, "Y"), (3, "X"), (4, "X")]:
        t = datetime.datetime(2025, 1, day, 8)
        rows.append(("r%d" % day, t, "K1", name, 40.7, -73.9, "K2", "E", 40.71, -73.91, t.date()))
    trips = spark.createDataFrame(
        rows,
        "ride_id string, started_at timestamp_ntz, start_station_business_key string, start_station_name string, "
        "start_lat double, start_lng double, end_station_business_key string, end_station_name string, "
        "end_lat double, end_lng double, ride_date date",
    )
    hist = [r for r in replay.station_history(trips).collect() if r.station_business_key == "K1"]
    assert [(r.version, r.station_name) for r in hist] == [(1, "X"), (2, "Y"), (3, "X")]
    assert hist[0].valid_to == hist[1].valid_from and hist[2].valid_to is None
