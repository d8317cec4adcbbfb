"""Vendor and per-trip reports over the typed ``taxi_trips`` table.

The SQL constants beside each job state the same result in plain SQL over a
view named ``taxi_trips`` (written for DuckDB); tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import fares, tips, vendors
from tripflow.sources import store
from tripflow.sources.tables import read_table


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_trips")


# ------------------------------------------------------------ per vendor

def vendor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.vendor_report(_trips(spark, base_dir))


def vendor_report_stated(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.vendor_report_stated(_trips(spark, base_dir))


def vendor_avg_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.by_vendor(_trips(spark, base_dir), vendors.avg_trip_distance())


def vendor_amount_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.by_vendor(_trips(spark, base_dir), vendors.amount_variance())


def vendor_daytime_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.by_vendor(_trips(spark, base_dir), vendors.daytime_trips())


def vendor_new_year_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.by_vendor(_trips(spark, base_dir), vendors.new_year_hour_trips())


def vendor_new_year_spanning(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.by_vendor(_trips(spark, base_dir), vendors.new_year_spanning_trips())


def vendor_max_cost_per_passenger(spark: SparkSession, base_dir: str) -> DataFrame:
    return vendors.by_vendor(_trips(spark, base_dir), vendors.max_cost_per_passenger())


def fare_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fare of each trip beside what such a trip usually costs; the learned tariff is published."""
    return fares.check_fares(_trips(spark, base_dir), store.default_root(spark, "fare-tariffs"))


_VENDOR_METRICS_SQL = {
    "avg_trip_distance": "avg(trip_distance)",
    "amount_variance": "var_samp(CAST(total_amount AS DOUBLE))",
    "daytime_trips": "CAST(count(*) FILTER (WHERE hour(tpep_pickup_datetime) BETWEEN 6 AND 17) AS BIGINT)",
    "new_year_trips": (
        "CAST(count(*) FILTER (WHERE (month(tpep_pickup_datetime) = 12 AND day(tpep_pickup_datetime) = 31"
        " AND hour(tpep_pickup_datetime) = 23) OR (month(tpep_dropoff_datetime) = 1"
        " AND day(tpep_dropoff_datetime) = 1 AND hour(tpep_dropoff_datetime) = 0)) AS BIGINT)"
    ),
    "new_year_in_trip": (
        "CAST(count(*) FILTER (WHERE year(tpep_dropoff_datetime) > year(tpep_pickup_datetime)) AS BIGINT)"
    ),
    "max_cost_per_passenger": (
        "max(CAST(total_amount AS DOUBLE) / CAST(NULLIF(passenger_count, 0) AS DOUBLE))"
    ),
}


def _vendor_sql(*metrics: str) -> str:
    cols = ",\n       ".join(f"{_VENDOR_METRICS_SQL[m]} AS {m}" for m in metrics)
    return f"SELECT VendorID,\n       {cols}\nFROM taxi_trips\nGROUP BY VendorID"


VENDOR_REPORT_SQL = _vendor_sql(
    "avg_trip_distance", "amount_variance", "daytime_trips", "new_year_trips", "max_cost_per_passenger"
)
VENDOR_REPORT_STATED_SQL = _vendor_sql(
    "avg_trip_distance", "amount_variance", "daytime_trips", "new_year_in_trip", "max_cost_per_passenger"
)
VENDOR_AVG_DISTANCE_SQL = _vendor_sql("avg_trip_distance")
VENDOR_AMOUNT_VARIANCE_SQL = _vendor_sql("amount_variance")
VENDOR_DAYTIME_TRIPS_SQL = _vendor_sql("daytime_trips")
VENDOR_NEW_YEAR_TRIPS_SQL = _vendor_sql("new_year_trips")
VENDOR_NEW_YEAR_SPANNING_SQL = _vendor_sql("new_year_in_trip")
VENDOR_MAX_COST_PER_PASSENGER_SQL = _vendor_sql("max_cost_per_passenger")


def vendor_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, mean fare and mean tip share per vendor and pickup hour of day."""
    return vendors.hourly_profile(_trips(spark, base_dir))


VENDOR_HOURLY_PROFILE_SQL = """SELECT VendorID,
       hour(tpep_pickup_datetime) AS pickup_hour,
       count(*) AS trips,
       avg(fare_amount) AS avg_fare,
       avg(CAST(tip_amount AS DOUBLE) / CAST(NULLIF(total_amount, 0) AS DOUBLE)) AS avg_tip_share
FROM taxi_trips
GROUP BY VendorID, hour(tpep_pickup_datetime)"""


# -------------------------------------------------------------- per trip

def tip_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.tip_share_report(_trips(spark, base_dir))


def tip_share_vs_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.tip_share_vs_global(_trips(spark, base_dir))


def tip_share_vs_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.tip_share_vs_vendor(_trips(spark, base_dir))


def tip_share_vs_longer(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.tip_share_vs_longer(_trips(spark, base_dir), same_date=False)


def tip_share_vs_longer_same_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.tip_share_vs_longer(_trips(spark, base_dir), same_date=True)


def trip_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.trip_speed_report(_trips(spark, base_dir))


def speed_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.speed_flag_report(_trips(spark, base_dir))


def speed_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.speed_rank_report(_trips(spark, base_dir))


def trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.trip_report(_trips(spark, base_dir))


def trip_report_stated(spark: SparkSession, base_dir: str) -> DataFrame:
    return tips.trip_report_stated(_trips(spark, base_dir))


# The per-trip SQL below is the direct statement: theta self-joins for the
# "longer trips" means and a window rank, as a small-scale cross-check.
_TRIP_MEASURES_SQL = """
measures AS (
  SELECT trip_id, VendorID, tpep_pickup_datetime AS pickup, trip_distance,
         CASE WHEN total_amount <> 0 THEN CAST(tip_amount / total_amount AS DECIMAL(27,15)) END AS share,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS minutes
  FROM taxi_trips
),
speeds AS (
  SELECT *, CASE WHEN minutes <> 0 THEN trip_distance / minutes END AS speed FROM measures
),
g AS (SELECT avg(share) AS global_share FROM measures),
v AS (SELECT VendorID, avg(share) AS vendor_share, avg(minutes) AS vendor_minutes
      FROM measures GROUP BY VendorID)"""


def _peers_sql(key: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT l.trip_id, avg(r.share) AS peer_share
  FROM (SELECT DISTINCT trip_id, pickup, trip_distance FROM measures) l
  JOIN measures r
    ON {key.format('l')} = {key.format('r')} AND r.trip_distance > l.trip_distance
  GROUP BY l.trip_id
)"""


_DAY = "day({}.pickup)"
_DATE = "CAST({}.pickup AS DATE)"


def _round4(expr: str) -> str:
    return f"CAST(round({expr}, 4) AS DECIMAL(10,4))"


TIP_SHARE_SQL = f"""WITH {_TRIP_MEASURES_SQL}
SELECT DISTINCT trip_id, {_round4('share')} AS tip_share FROM measures"""

TIP_SHARE_VS_GLOBAL_SQL = f"""WITH {_TRIP_MEASURES_SQL}
SELECT DISTINCT trip_id, {_round4('share - global_share')} AS diff_global FROM measures, g"""

TIP_SHARE_VS_VENDOR_SQL = f"""WITH {_TRIP_MEASURES_SQL}
SELECT DISTINCT m.trip_id, {_round4('m.share - v.vendor_share')} AS diff_vendor
FROM measures m JOIN v ON m.VendorID IS NOT DISTINCT FROM v.VendorID"""

TIP_SHARE_VS_LONGER_SQL = f"""WITH {_TRIP_MEASURES_SQL}, {_peers_sql(_DAY, 'p')}
SELECT DISTINCT m.trip_id, {_round4('m.share - p.peer_share')} AS diff_longer
FROM measures m LEFT JOIN p ON m.trip_id = p.trip_id"""

TIP_SHARE_VS_LONGER_SAME_DATE_SQL = f"""WITH {_TRIP_MEASURES_SQL}, {_peers_sql(_DATE, 'p')}
SELECT DISTINCT m.trip_id, {_round4('m.share - p.peer_share')} AS diff_longer_same_date
FROM measures m LEFT JOIN p ON m.trip_id = p.trip_id"""

TRIP_SPEED_SQL = f"""WITH {_TRIP_MEASURES_SQL}
SELECT DISTINCT trip_id, minutes, speed FROM speeds"""

_FLAG_SQL = (
    "CAST(CASE WHEN s.speed - CASE WHEN v.vendor_minutes <> 0 THEN s.trip_distance / v.vendor_minutes END > 0"
    " THEN 1 ELSE 0 END AS INTEGER)"
)

SPEED_FLAG_SQL = f"""WITH {_TRIP_MEASURES_SQL}
SELECT DISTINCT s.trip_id, {_FLAG_SQL} AS speed_flag
FROM speeds s JOIN v ON s.VendorID IS NOT DISTINCT FROM v.VendorID"""

_RANK_SQL = "rank() OVER (PARTITION BY VendorID ORDER BY speed DESC NULLS LAST)"

SPEED_RANK_SQL = f"""WITH {_TRIP_MEASURES_SQL},
ranked AS (SELECT trip_id, CAST({_RANK_SQL} AS BIGINT) AS speed_rank FROM speeds)
SELECT DISTINCT trip_id, speed_rank FROM ranked"""

TRIP_REPORT_SQL = f"""WITH {_TRIP_MEASURES_SQL}, {_peers_sql(_DAY, 'p')}
SELECT DISTINCT s.trip_id,
       {_round4('s.share')} AS tip_share,
       {_round4('s.share - g.global_share')} AS diff_global,
       {_round4('s.share - v.vendor_share')} AS diff_vendor,
       {_round4('s.share - p.peer_share')} AS diff_longer,
       {_FLAG_SQL} AS speed_flag
FROM speeds s CROSS JOIN g
JOIN v ON s.VendorID IS NOT DISTINCT FROM v.VendorID
LEFT JOIN p ON s.trip_id = p.trip_id"""

TRIP_REPORT_STATED_SQL = f"""WITH {_TRIP_MEASURES_SQL}, {_peers_sql(_DATE, 'p')},
ranked AS (SELECT trip_id, CAST({_RANK_SQL} AS BIGINT) AS speed_rank FROM speeds)
SELECT DISTINCT s.trip_id,
       {_round4('s.share')} AS tip_share,
       {_round4('s.share - g.global_share')} AS diff_global,
       {_round4('s.share - v.vendor_share')} AS diff_vendor,
       {_round4('s.share - p.peer_share')} AS diff_longer_same_date,
       r.speed_rank
FROM speeds s CROSS JOIN g
JOIN v ON s.VendorID IS NOT DISTINCT FROM v.VendorID
LEFT JOIN p ON s.trip_id = p.trip_id
JOIN (SELECT DISTINCT trip_id, speed_rank FROM ranked) r ON s.trip_id = r.trip_id"""
