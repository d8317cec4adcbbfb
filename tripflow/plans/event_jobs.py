"""Jobs turning stored trips into events, messages and trip-level counts."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import events
from tripflow.session import stage_table
from tripflow.sources import store, topic
from tripflow.sources.tables import read_table, table_path

TRIP_TOPIC = "trip_feed"
# The moment the "under way" counts look at: New Year's midnight, wall-clock.
NEW_YEAR_INSTANT = datetime(2019, 1, 1, 0, 0, 0)
PAGE_OFFSET = 0
PAGE_SIZE = 32


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_trips")


def store_events(trips: DataFrame, events_root: str) -> DataFrame:
    """Replace the stored event table with the events of ``trips``, in event order.

    The sorted write range-partitions by the event order, so the part files
    hold consecutive slices of it. Returns the stored table.
    """
    built = events.build_events(trips).orderBy(*events.event_order())
    path = store.publish(built, events_root)
    return trips.sparkSession.read.parquet(path)


def trip_events_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_events(_trips(spark, base_dir), store.default_root(spark, "trip-events"))


def short_trip_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.short_trip_audit(_trips(spark, base_dir))


def events_page(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _trips(spark, base_dir).select(
        "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"
    )
    page = events.events_page(events.build_events(trips), PAGE_OFFSET, PAGE_SIZE)
    return page.select("position", "trip_id", "event_type", "event_time", "PULocationID", "DOLocationID")


def events_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serialise every event and send those to the trip topic that it does not hold yet.

    Without a broker configured, the topic is a folder of record files below the work root,
    one for each trip table, as different tables use the same trip ids. Returns the messages
    of all events, sent by this run or before.
    """
    messages = stage_table(events.event_messages(events.build_events(_trips(spark, base_dir))), "event-messages")
    table = hashlib.sha256(table_path(base_dir, "taxi_trips").encode()).hexdigest()[:16]
    topic.publish_messages(messages, TRIP_TOPIC, topic_dir=f"{store.default_root(spark, 'trip-topic')}/{table}")
    return messages


def active_trips_at_instant(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.active_trips_at(_trips(spark, base_dir), NEW_YEAR_INSTANT)


def active_by_location_at_instant(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.active_by_zone_at(_trips(spark, base_dir), NEW_YEAR_INSTANT)


def zone_route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.route_counts(_trips(spark, base_dir))


def zone_popular_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    return events.popular_destinations(events.route_counts(_trips(spark, base_dir)))


def zone_trip_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept trips per pickup zone with their mean and longest duration."""
    return events.zone_durations(_trips(spark, base_dir))


def zone_peak_active_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest moment of every pickup zone and of the whole city."""
    return events.peak_active(_trips(spark, base_dir))


def trips_deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the trips table with one row per trip_id; return the stored rows."""
    path = store.publish(events.distinct_trips(_trips(spark, base_dir)), store.default_root(spark, "trips"))
    return spark.read.parquet(path)


# Plain SQL statements of the same results over a view ``taxi_trips``.
_KEPT_SQL = """kept AS (
  SELECT DISTINCT * FROM taxi_trips
  WHERE date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) > 60000000
)"""

_EVENTS_SQL = f"""WITH {_KEPT_SQL},
ev AS (
  SELECT trip_id, 'start' AS event_type, tpep_pickup_datetime AS event_time, VendorID, tpep_pickup_datetime,
         NULL AS tpep_dropoff_datetime, NULL AS passenger_count, NULL AS trip_distance, NULL AS RatecodeID,
         NULL AS store_and_fwd_flag, PULocationID, NULL AS DOLocationID, NULL AS payment_type,
         NULL AS fare_amount, NULL AS extra, NULL AS mta_tax, NULL AS tip_amount, NULL AS tolls_amount,
         NULL AS improvement_surcharge, NULL AS total_amount
  FROM kept
  UNION ALL
  SELECT trip_id, 'end', tpep_dropoff_datetime, NULL, NULL, tpep_dropoff_datetime, passenger_count,
         trip_distance, RatecodeID, store_and_fwd_flag, NULL, DOLocationID, payment_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
  FROM kept
)"""

TRIP_EVENTS_BUILD_SQL = f"""{_EVENTS_SQL}
SELECT * FROM ev"""

EVENTS_PAGE_SQL = f"""{_EVENTS_SQL},
ordered AS (
  SELECT CAST(row_number() OVER (ORDER BY event_time, trip_id, event_type DESC) AS INTEGER) AS position,
         trip_id, event_type, event_time, PULocationID, DOLocationID
  FROM ev
)
SELECT * FROM ordered WHERE position > {PAGE_OFFSET} AND position <= {PAGE_OFFSET + PAGE_SIZE}"""

SHORT_TRIP_AUDIT_SQL = """SELECT DISTINCT trip_id,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1000000.0 AS duration_seconds,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
            WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative'
            WHEN tpep_dropoff_datetime = tpep_pickup_datetime THEN 'zero'
            ELSE 'under_minute' END AS reason
FROM taxi_trips
WHERE NOT coalesce(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) > 60000000, false)"""

_INSTANT_SQL = "TIMESTAMP '2019-01-01 00:00:00'"

ACTIVE_TRIPS_AT_INSTANT_SQL = f"""WITH {_KEPT_SQL}
SELECT CAST(count(DISTINCT trip_id) AS BIGINT) AS active_trips FROM kept
WHERE tpep_pickup_datetime <= {_INSTANT_SQL} AND tpep_dropoff_datetime > {_INSTANT_SQL}"""

ACTIVE_BY_LOCATION_AT_INSTANT_SQL = f"""WITH {_KEPT_SQL}
SELECT PULocationID,
       CAST(count(DISTINCT trip_id) FILTER (WHERE tpep_dropoff_datetime > {_INSTANT_SQL}) AS BIGINT) AS active_trips
FROM kept WHERE tpep_pickup_datetime <= {_INSTANT_SQL}
GROUP BY PULocationID"""

ZONE_ROUTE_COUNTS_SQL = f"""WITH {_KEPT_SQL}
SELECT PULocationID, DOLocationID, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
FROM kept GROUP BY PULocationID, DOLocationID"""

ZONE_POPULAR_DESTINATION_SQL = f"""WITH {_KEPT_SQL},
routes AS (SELECT PULocationID, DOLocationID, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
           FROM kept GROUP BY PULocationID, DOLocationID),
ranked AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, DOLocationID) AS rn
           FROM routes)
SELECT PULocationID, DOLocationID, trips FROM ranked WHERE rn = 1"""

ZONE_PEAK_ACTIVE_TRIPS_SQL = f"""WITH {_KEPT_SQL},
zoned AS (SELECT PULocationID, tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM kept
          UNION ALL SELECT NULL, tpep_pickup_datetime, tpep_dropoff_datetime FROM kept),
changes AS (SELECT PULocationID, s AS t, 1 AS d FROM zoned UNION ALL SELECT PULocationID, e, -1 FROM zoned),
moments AS (SELECT PULocationID, t, sum(d) AS d FROM changes GROUP BY PULocationID, t),
levels AS (SELECT PULocationID, t, sum(d) OVER (PARTITION BY PULocationID ORDER BY t) AS level FROM moments),
ranked AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY level DESC, t) AS rn FROM levels)
SELECT PULocationID, CAST(level AS BIGINT) AS peak_active, t AS peak_time FROM ranked WHERE rn = 1"""

TRIPS_DEDUPLICATE_SQL = """SELECT DISTINCT * FROM taxi_trips"""

ZONE_TRIP_DURATIONS_SQL = f"""WITH {_KEPT_SQL}
SELECT PULocationID,
       CAST(count(*) AS BIGINT) AS trips,
       avg(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6) AS avg_duration_seconds,
       max(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6) AS max_duration_seconds
FROM kept GROUP BY PULocationID"""
