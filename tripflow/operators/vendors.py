"""Per-vendor trip reports: one grouped aggregation over the trips.

All metrics of a report come from one ``groupBy('VendorID').agg(...)``, so they
share one scan (one state of the table) and one small partial-aggregate
shuffle: each task pre-aggregates its rows, and only one row per vendor per
task crosses the network, however few vendors there are. A NULL vendor is a
group of its own, as SQL grouping treats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trip_math import tip_share
from tripflow.schemas import DROPOFF, PICKUP


def avg_trip_distance() -> Column:
    return F.avg("trip_distance").alias("avg_trip_distance")


def amount_variance() -> Column:
    """Sample variance (divisor n - 1) of total_amount; NULL below two values."""
    return F.var_samp(F.col("total_amount").cast("double")).alias("amount_variance")


def daytime_trips() -> Column:
    """Trips picked up in hours 6 to 17 inclusive, wall-clock."""
    return F.count_if(F.hour(PICKUP).between(6, 17)).alias("daytime_trips")


def new_year_hour_trips() -> Column:
    """Pickup in hour 23 of 31 December or dropoff in hour 0 of 1 January, any year.

    These trips need not cross midnight; a trip meeting both tests counts once.
    """
    p, d = F.col(PICKUP), F.col(DROPOFF)
    late_pickup = (F.month(p) == 12) & (F.dayofmonth(p) == 31) & (F.hour(p) == 23)
    early_dropoff = (F.month(d) == 1) & (F.dayofmonth(d) == 1) & (F.hour(d) == 0)
    return F.count_if(late_pickup | early_dropoff).alias("new_year_trips")


def new_year_spanning_trips() -> Column:
    """Trips whose dropoff lies in a later calendar year than the pickup."""
    return F.count_if(F.year(DROPOFF) > F.year(PICKUP)).alias("new_year_in_trip")


def max_cost_per_passenger() -> Column:
    """Largest total_amount / passenger_count over rows with passengers.

    The ratio is taken exactly in DECIMAL and only the maximum becomes DOUBLE.
    """
    ratio = F.try_divide(F.col("total_amount"), F.nullif(F.col("passenger_count"), F.lit(0)))
    return F.max(ratio).cast("double").alias("max_cost_per_passenger")


def by_vendor(trips: DataFrame, *metrics: Column) -> DataFrame:
    return trips.groupBy("VendorID").agg(*metrics)


def vendor_report(trips: DataFrame) -> DataFrame:
    """Mean distance, amount variance, daytime trips, New Year hour trips and
    top cost per passenger, per vendor, in one pass."""
    return by_vendor(
        trips,
        avg_trip_distance(),
        amount_variance(),
        daytime_trips(),
        new_year_hour_trips(),
        max_cost_per_passenger(),
    )


def vendor_report_stated(trips: DataFrame) -> DataFrame:
    """As ``vendor_report``, with New Year counted only for trips crossing it."""
    return by_vendor(
        trips,
        avg_trip_distance(),
        amount_variance(),
        daytime_trips(),
        new_year_spanning_trips(),
        max_cost_per_passenger(),
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup hour of day (0-23, NULL without a pickup time):
    ``trips``, ``avg_fare`` and ``avg_tip_share``.

    Rows count as stored, like the other vendor reports, so hours 6 to 17 add
    up to ``daytime_trips``. The tip share is tip / total per trip, skipped
    where the total is 0 or missing. The grouping key has at most 24 values
    per vendor, so partial aggregation leaves a few hundred rows per task.
    """
    return trips.groupBy("VendorID", F.hour(PICKUP).alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg(tip_share()).cast("double").alias("avg_tip_share"),
    )
