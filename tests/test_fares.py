"""Expected fares: accuracy on trips that were not learned from, and independence of a trip's own fare."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripflow.operators import fares
from tripflow.sources import store


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "taxi_trips.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_usual_fares_are_met(spark, data_dir, tmp_path, folder):
    trips = spark.read.parquet(os.path.join(data_dir, folder, "taxi_trips.parquet"))
    root = str(tmp_path / "tariffs")
    found = {r.trip_id: r for r in fares.check_fares(trips, root).collect()}
    assert len(found) == trips.select("trip_id").distinct().count()
    times = F.col("tpep_pickup_datetime").isNull() | F.col("tpep_dropoff_datetime").isNull()
    unknown = trips.where(times | F.col("trip_distance").isNull()).select("trip_id").distinct().collect()
    assert {i for i, r in found.items() if r.expected_fare is None} == {r.trip_id for r in unknown}
    tariffs = {r.fold: r for r in store.read_current(spark, root).collect()}
    assert len(tariffs) == fares.FOLDS + 1
    assert min(r.share_within for r in tariffs.values()) >= 0.95


def test_a_wrong_fare_does_not_explain_itself_nor_move_the_rest(spark, trips, tmp_path):
    before = {r.trip_id: r for r in fares.check_fares(trips, str(tmp_path / "a")).collect()}
    chosen = min(i for i, r in before.items() if r.fare_amount > 0 and r.expected_fare is not None)
    one = trips.withColumn("fare_amount", F.when(F.col("trip_id") == chosen, 900.0).otherwise(F.col("fare_amount")))
    after = {r.trip_id: r for r in fares.check_fares(one, str(tmp_path / "b")).collect()}
    assert after[chosen].expected_fare == before[chosen].expected_fare and after[chosen].fare_amount == 900.0

    # A tenth of all fares is made wrong for the test.
    wrong = trips.withColumn("fare_amount", F.when(F.col("trip_id") % 10 == 3, F.col("fare_amount") * 4).otherwise(F.col("fare_amount")))
    moved = fares.check_fares(wrong, str(tmp_path / "c")).where("expected_fare IS NOT NULL").collect()
    assert max(abs(r.expected_fare / before[r.trip_id].expected_fare - 1) for r in moved) < 0.1


def test_later_trips_use_the_published_tariff(spark, trips, tmp_path):
    root = str(tmp_path / "tariffs")
    learned = {r.trip_id: r.expected_fare for r in fares.check_fares(trips, root).collect()}
    later = fares.expected_fares(spark, trips.limit(50), root).where("expected_fare IS NOT NULL").collect()
    assert later and all(abs(r.expected_fare / learned[r.trip_id] - 1) < 0.05 for r in later)


def test_no_trips(spark, trips, tmp_path):
    assert fares.check_fares(trips.limit(0), str(tmp_path / "tariffs")).collect() == []
