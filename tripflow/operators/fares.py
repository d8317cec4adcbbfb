"""What a trip usually costs, learned from the trips themselves, to find wrong fares.

The expected fare is a base amount plus a price per mile and per minute. These three numbers
minimise the sum of absolute relative errors, so a share of wrong fares does not move them. Each
round of the fit is one pass over three numbers per trip; only 80 sums reach the driver.

Trips are dealt into ``FOLDS`` folds by a hash of their id. A trip is judged by a tariff learned
from the other folds alone, so its own fare has no part in what is expected of it. One more
tariff, learned from all trips, is meant for later trips.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trip_math import trip_minutes
from tripflow.session import stage_table
from tripflow.sources import store

FOLDS = 4
ROUNDS = 6
LEAST_ERROR = 0.01
"""Relative errors below this weigh the same, which keeps the weights of the fit finite."""
# Tasks receive the code itself, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARIFF_SCHEMA = "fold INT, base DOUBLE, per_mile DOUBLE, per_minute DOUBLE, trips BIGINT, share_within DOUBLE"


def trip_measures(trips: DataFrame) -> DataFrame:
    """``trip_id, fare_amount, miles, minutes, fold``, one row per trip; negative measures count as 0."""
    at_least_0 = [F.when(c.isNotNull(), F.greatest(c, F.lit(0.0))) for c in (F.col("trip_distance"), trip_minutes())]
    rows = trips.select(
        "trip_id", "fare_amount", at_least_0[0].alias("miles"), at_least_0[1].alias("minutes"),
        F.pmod(F.xxhash64("trip_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    return rows.dropDuplicates(["trip_id"])


def is_ordinary() -> Column:
    """Trips to learn from and to measure by: charged, longer than a minute, with finite values."""
    endless = float("inf")
    return (F.col("fare_amount") > 0) & (F.col("fare_amount") < endless) & (F.col("minutes") > 1) & (F.col("miles") < endless)


def within_allowed(expected: Column) -> Column:
    """Whether the fare is at most 1 dollar or 10 % of itself away from ``expected``, whichever is more."""
    return F.abs(expected - F.col("fare_amount")) <= F.greatest(F.lit(1.0), F.abs("fare_amount") * 0.1)


def _price(tariff: np.ndarray) -> Column:
    base, per_mile, per_minute = (F.lit(float(x)) for x in tariff)
    return base + per_mile * F.col("miles") + per_minute * F.col("minutes")


def learn_tariffs(measures: DataFrame) -> np.ndarray:
    """A row of three prices per fold, learned from all other folds, and a last row learned from all.

    With no trip to learn from, the prices are 0.
    """
    tariffs = np.zeros((FOLDS + 1, 3))
    ordinary = measures.where(is_ordinary()).select("fare_amount", "miles", "minutes", "fold")
    for number in range(ROUNDS):
        known = tariffs if number else None

        def weighted_products(batches: Iterator[pd.DataFrame], known: np.ndarray | None = known) -> Iterator[pd.DataFrame]:
            total = np.zeros((FOLDS + 1, 4, 4))
            for trips in batches:
                x = np.column_stack([np.ones(len(trips)), trips["miles"], trips["minutes"], trips["fare_amount"]])
                size = x[:, :3].sum(axis=1)
                for fold in range(FOLDS + 1):
                    error = 1.0 if known is None else np.maximum(np.abs(x[:, 3] - x[:, :3] @ known[fold]) / size, LEAST_ERROR)
                    weight = (trips["fold"].to_numpy() != fold) / (size * size * error)
                    total[fold] += (x * weight[:, None]).T @ x
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

        sums = ordinary.mapInPandas(weighted_products, "place INT, value DOUBLE").groupBy("place").agg(F.sum("value"))
        total = np.zeros((FOLDS + 1) * 16)
        for place, value in sums.collect():
            total[place] = value
        products = total.reshape(FOLDS + 1, 4, 4)
        tariffs = np.array([np.linalg.lstsq(m[:3, :3], m[:3, 3], rcond=None)[0] for m in products])
    return tariffs


def check_fares(trips: DataFrame, tariff_root: str) -> DataFrame:
    """``trip_id, fare_amount, expected_fare`` for every trip; the learned tariffs are published.

    ``expected_fare`` is in whole cents. It is NULL for trips without a distance or a duration.
    The tariffs at ``tariff_root`` (``TARIFF_SCHEMA``) carry the share of trips within the allowed
    error, measured on trips that had no part in learning. ``fold`` is NULL for the tariff for
    later trips; its share is that of all folds together.
    """
    measures = stage_table(trip_measures(trips), "trip-measures")
    tariffs = learn_tariffs(measures)
    expected = F.round(F.get(F.array(*map(_price, tariffs[:FOLDS])), F.col("fold")), 2)
    priced = measures.withColumn("expected_fare", expected)

    shares = priced.where(is_ordinary()).groupBy("fold").agg(
        F.count("*").alias("trips"), F.count_if(within_allowed(F.col("expected_fare"))).alias("within")
    )
    held_out = {row.fold: (row.trips, row.within) for row in shares.collect()}
    held_out[None] = tuple(map(sum, zip((0, 0), *held_out.values(), strict=True)))
    rows = []
    for fold, tariff in zip([*range(FOLDS), None], tariffs, strict=True):
        n, within = held_out.get(fold, (0, 0))
        rows.append((fold, *map(float, tariff), n, within / n if n else None))
    store.publish(trips.sparkSession.createDataFrame(rows, TARIFF_SCHEMA).coalesce(1), tariff_root)
    return priced.select("trip_id", F.col("fare_amount").cast("double").alias("fare_amount"), "expected_fare")


def expected_fares(spark: SparkSession, trips: DataFrame, tariff_root: str) -> DataFrame:
    """``trip_id, fare_amount, expected_fare`` of later trips, by the tariff published last."""
    tariff = store.read_current(spark, tariff_root, schema=TARIFF_SCHEMA).where("fold IS NULL").first()
    price = F.round(_price(np.array([tariff.base, tariff.per_mile, tariff.per_minute])), 2)
    return trip_measures(trips).select("trip_id", F.col("fare_amount").cast("double").alias("fare_amount"), price.alias("expected_fare"))
