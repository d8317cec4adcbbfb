"""Jobs over the records of the trip event topic (``trip_messages``).

The ``stream_*`` results are the final state of the live counters after the
whole topic, computed in one batch pass with the same decoding as the
streaming job; ``live_active_trips_job`` runs the streaming job itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import events as trip_events
from tripflow.operators import trip_feed
from tripflow.session import run_id, work_root
from tripflow.sources import store, topic
from tripflow.sources.tables import read_table, stream_path
from tripflow.streaming import live_counts, live_departures, live_destinations, live_events

LOOKUP_ORIGIN = 161


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trip_messages")


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    events, _ = topic.decode(_records(spark, base_dir))
    return events


def _deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.dedup_events(trip_feed.by_trip(_decoded(spark, base_dir)))


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.started_trips(_deduped(spark, base_dir))


def messages_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events of every decodable record; the rest go to a quarantine
    (partition, offset, raw record and reason) stored below the work root."""
    events, quarantine = topic.decode(_records(spark, base_dir))
    store.publish(quarantine, store.default_root(spark, "trip-topic-quarantine"))
    return events.select(
        "partition", "offset", "trip_id", "event_type", "event_time", "VendorID", "PULocationID",
        "DOLocationID", "passenger_count", "trip_distance", "tip_amount", "total_amount",
    )


def topic_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = topic.parse_records(_records(spark, base_dir))
    return trip_feed.delivery_audit(parsed, topic.decoded_events(parsed))


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return _deduped(spark, base_dir)


def stream_trips_started(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.trips_started(_deduped(spark, base_dir))


def stream_starts_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.starts_by_zone(_deduped(spark, base_dir))


def stream_location_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.zone_sessions(_deduped(spark, base_dir))


def stream_pair_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.pair_trips(_deduped(spark, base_dir))


def stream_active_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.active_trips(_trips(spark, base_dir))


def stream_active_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.active_by_zone(_trips(spark, base_dir))


def stream_route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.route_counts(stream_pair_trips(spark, base_dir))


def stream_popular_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_events.popular_destinations(stream_route_counts(spark, base_dir))


def popular_destination_for_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popular-destination row of origin zone 161, or no row."""
    return stream_popular_destination(spark, base_dir).where(F.col("PULocationID") == LOOKUP_ORIGIN)


def stream_late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.late_events(_decoded(spark, base_dir))


def zone_idle_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_feed.idle_moments(_trips(spark, base_dir))


def stream_zone_departures_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips started per pickup zone in windows of 15 minutes, late and repeated events settled."""
    return trip_feed.zone_departures(_deduped(spark, base_dir), minutes=15)


def trips_rebuild_from_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the trips rebuilt from the topic to the trips archive; return the appended rows."""
    trips = trip_feed.rebuild_trips(_decoded(spark, base_dir))
    return spark.read.parquet(store.publish(trips, store.default_root(spark, "trips-archive")))


def _live_counters(spark: SparkSession, base_dir: str) -> tuple[DataFrame, str]:
    """Run the live counter job over the topic records until caught up; return the counters and their folder."""
    rid = run_id()
    counters_root = f"{store.default_root(spark, 'live-counters')}/{rid}"
    source = topic.record_files_stream(spark, stream_path(base_dir, "trip_messages"))
    return live_counts.run_until_caught_up(source, f"{work_root(spark)}/streams/live-counts-{rid}", counters_root), counters_root


def live_active_trips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counters (family, zones, value) that the live counter job publishes."""
    return _live_counters(spark, base_dir)[0]


def live_destination_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popular destination of zone 161, looked up in the published live counters of that zone."""
    return live_counts.look_up_destination(spark, _live_counters(spark, base_dir)[1], LOOKUP_ORIGIN)


def live_departures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the live departure jobs over the topic records until caught up; return what they published."""
    partitions = _records(spark, base_dir).select("partition").distinct().count()
    source = topic.record_files_stream(spark, stream_path(base_dir, "trip_messages"))
    return live_departures.run_until_caught_up(source, f"{work_root(spark)}/streams/departures-{run_id()}", partitions)


def destination_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the topic as a stream; return every change of a zone's most popular destination."""
    source = topic.record_files_stream(spark, stream_path(base_dir, "trip_messages"))
    return live_destinations.run_until_caught_up(source, f"{work_root(spark)}/streams/destinations-{run_id()}")


def live_distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop redelivered copies while the topic is read as a stream; return the log of events."""
    return _logged(spark, base_dir, "distinct-events", live_events.distinct_events, live_events.DISTINCT_SCHEMA)


def live_finished_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match starts and ends while the topic is read as a stream; return the log of finished trips."""
    return _logged(spark, base_dir, "finished-trips", live_events.finished_trips, live_events.PAIR_SCHEMA)


def _logged(spark: SparkSession, base_dir: str, name: str, rows: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    root = f"{work_root(spark)}/streams/{name}-{run_id()}"
    source = topic.record_files_stream(spark, stream_path(base_dir, "trip_messages"))
    live_counts.until_caught_up(live_events.start_log(rows(source), root, available_now=True))
    return spark.read.schema(schema).parquet(f"{root}/rows")


# ---------------------------------------------------------------- plain SQL
# The same results over a view ``trip_messages``, written directly.

_DECODED_SQL = """raw AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS js
  FROM trip_messages
),
fields AS (
  SELECT *, json_extract_string(js, '$.tpep_pickup_datetime') AS pu_t,
         json_extract_string(js, '$.tpep_dropoff_datetime') AS do_t
  FROM raw
),
decoded AS (
  SELECT "partition", "offset", "timestamp",
         CAST(json_extract(js, '$.trip_id') AS BIGINT) AS trip_id,
         CASE WHEN pu_t IS NOT NULL THEN 'start' ELSE 'end' END AS event_type,
         TRY_CAST(coalesce(pu_t, do_t) AS TIMESTAMP) AS event_time,
         CAST(json_extract(js, '$.VendorID') AS INTEGER) AS VendorID,
         CAST(json_extract(js, '$.PULocationID') AS INTEGER) AS PULocationID,
         CAST(json_extract(js, '$.DOLocationID') AS INTEGER) AS DOLocationID,
         CAST(json_extract(js, '$.passenger_count') AS INTEGER) AS passenger_count,
         CAST(json_extract(js, '$.trip_distance') AS DOUBLE) AS trip_distance,
         CAST(json_extract(js, '$.tip_amount') AS DOUBLE) AS tip_amount,
         CAST(json_extract(js, '$.total_amount') AS DOUBLE) AS total_amount
  FROM fields
  WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'
    AND json_type(js, '$.trip_id') IN ('UBIGINT', 'BIGINT')
    AND ((pu_t IS NULL) <> (do_t IS NULL))
    AND TRY_CAST(coalesce(pu_t, do_t) AS TIMESTAMP) IS NOT NULL
),
deduped AS (
  SELECT trip_id, event_type,
         arg_min(event_time, ("timestamp", "partition", "offset")) AS event_time,
         CASE WHEN event_type = 'start' THEN arg_min(PULocationID, ("timestamp", "partition", "offset")) END
           AS PULocationID,
         CASE WHEN event_type = 'end' THEN arg_min(DOLocationID, ("timestamp", "partition", "offset")) END
           AS DOLocationID
  FROM decoded GROUP BY trip_id, event_type
),
pairs AS (
  SELECT s.trip_id, s.PULocationID, e.DOLocationID, s.event_time AS start_time, e.event_time AS end_time
  FROM deduped s JOIN deduped e ON s.trip_id = e.trip_id
  WHERE s.event_type = 'start' AND e.event_type = 'end'
    AND e.event_time > s.event_time AND e.event_time <= s.event_time + INTERVAL 24 HOUR
),
routes AS (
  SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips FROM pairs
  GROUP BY PULocationID, DOLocationID
)"""

MESSAGES_DECODE_SQL = f"""WITH {_DECODED_SQL}
SELECT "partition", "offset", trip_id, event_type, event_time, VendorID, PULocationID, DOLocationID,
       passenger_count, trip_distance, tip_amount, total_amount
FROM decoded"""

STREAM_DEDUP_SQL = f"""WITH {_DECODED_SQL}
SELECT * FROM deduped"""

STREAM_PAIR_TRIPS_SQL = f"""WITH {_DECODED_SQL}
SELECT * FROM pairs"""

STREAM_TRIPS_STARTED_SQL = f"""WITH {_DECODED_SQL}
SELECT CAST(count(*) AS BIGINT) AS trips_started FROM deduped WHERE event_type = 'start'"""

STREAM_STARTS_BY_LOCATION_SQL = f"""WITH {_DECODED_SQL}
SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips_started FROM deduped
WHERE event_type = 'start' GROUP BY PULocationID"""

STREAM_ACTIVE_TRIPS_SQL = f"""WITH {_DECODED_SQL}
SELECT CAST((SELECT count(*) FROM deduped WHERE event_type = 'start') - (SELECT count(*) FROM pairs) AS BIGINT)
       AS active_trips"""

STREAM_ACTIVE_BY_LOCATION_SQL = f"""WITH {_DECODED_SQL}
SELECT s.PULocationID, CAST(s.n - coalesce(p.n, 0) AS BIGINT) AS active_trips
FROM (SELECT PULocationID, count(*) AS n FROM deduped WHERE event_type = 'start' GROUP BY PULocationID) s
LEFT JOIN (SELECT PULocationID, count(*) AS n FROM pairs GROUP BY PULocationID) p
  ON s.PULocationID IS NOT DISTINCT FROM p.PULocationID"""

STREAM_ROUTE_COUNTS_SQL = f"""WITH {_DECODED_SQL}
SELECT * FROM routes"""

STREAM_POPULAR_DESTINATION_SQL = f"""WITH {_DECODED_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, DOLocationID) AS rn
           FROM routes)
SELECT PULocationID, DOLocationID, trips FROM ranked WHERE rn = 1"""

POPULAR_DESTINATION_FOR_ORIGIN_SQL = f"""WITH {_DECODED_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, DOLocationID) AS rn
           FROM routes)
SELECT PULocationID, DOLocationID, trips FROM ranked WHERE rn = 1 AND PULocationID = {LOOKUP_ORIGIN}"""

STREAM_ZONE_DEPARTURES_WINDOW_SQL = f"""WITH {_DECODED_SQL},
starts AS (SELECT PULocationID, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start
           FROM deduped WHERE event_type = 'start')
SELECT PULocationID, window_start, window_start + INTERVAL 15 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS trips_started
FROM starts GROUP BY PULocationID, window_start"""

STREAM_LOCATION_SESSIONS_SQL = f"""WITH {_DECODED_SQL},
starts AS (SELECT PULocationID, event_time FROM deduped WHERE event_type = 'start'),
marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM starts WINDOW w AS (PARTITION BY PULocationID ORDER BY event_time)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY PULocationID ORDER BY event_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked
)
SELECT PULocationID, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS starts
FROM numbered GROUP BY PULocationID, session"""

STREAM_LATE_EVENT_REPORT_SQL = f"""WITH {_DECODED_SQL},
running AS (
  SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM decoded
)
SELECT "partition", "offset", trip_id, event_type, event_time,
       CAST(floor(date_diff('microsecond', event_time, newest_before) / 1000000) AS BIGINT) AS lag_seconds
FROM running
WHERE date_diff('microsecond', event_time, newest_before) > 30 * 60 * 1000000"""

TOPIC_DELIVERY_AUDIT_SQL = f"""WITH {_DECODED_SQL},
ranked AS (
  SELECT "partition", row_number() OVER (PARTITION BY trip_id, event_type
                                         ORDER BY "timestamp", "partition", "offset") AS rn
  FROM decoded
),
copies AS (SELECT "partition", count(*) FILTER (WHERE rn > 1) AS copies FROM ranked GROUP BY "partition"),
decodable AS (SELECT "partition", count(*) AS n FROM decoded GROUP BY "partition")
SELECT m."partition", CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) - coalesce(any_value(d.n), 0) AS BIGINT) AS undecodable,
       CAST(coalesce(any_value(c.copies), 0) AS BIGINT) AS copies,
       min(m."offset") AS first_offset, max(m."offset") AS last_offset
FROM trip_messages m
LEFT JOIN decodable d ON d."partition" = m."partition"
LEFT JOIN copies c ON c."partition" = m."partition"
GROUP BY m."partition\""""

LIVE_ACTIVE_TRIPS_JOB_SQL = f"""WITH {_DECODED_SQL},
starts AS (SELECT PULocationID FROM deduped WHERE event_type = 'start')
SELECT 'total_active' AS family, CAST(NULL AS INTEGER) AS PULocationID, CAST(NULL AS INTEGER) AS DOLocationID,
       CAST((SELECT count(*) FROM starts) - (SELECT count(*) FROM pairs) AS BIGINT) AS value
UNION ALL
SELECT 'active_by_location', s.PULocationID, NULL, CAST(s.n - coalesce(p.n, 0) AS BIGINT)
FROM (SELECT PULocationID, count(*) AS n FROM starts GROUP BY PULocationID) s
LEFT JOIN (SELECT PULocationID, count(*) AS n FROM pairs GROUP BY PULocationID) p
  ON s.PULocationID IS NOT DISTINCT FROM p.PULocationID
UNION ALL
SELECT 'route', PULocationID, DOLocationID, trips FROM routes"""


LIVE_DISTINCT_EVENTS_SQL, LIVE_FINISHED_TRIPS_SQL = STREAM_DEDUP_SQL, STREAM_PAIR_TRIPS_SQL
LIVE_DESTINATION_LOOKUP_SQL = POPULAR_DESTINATION_FOR_ORIGIN_SQL

# The leader at a moment has the largest total so far; zones are below 1000, so one number holds both.
DESTINATION_LOOKUP_JOB_SQL = f"""WITH {_DECODED_SQL},
arrivals AS (SELECT PULocationID, DOLocationID, end_time, count(*) AS n FROM pairs GROUP BY ALL),
totals AS (SELECT *, sum(n) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY end_time) AS total FROM arrivals),
leaders AS (
  SELECT DISTINCT PULocationID, end_time,
         max(total * 1000 - DOLocationID) OVER (PARTITION BY PULocationID ORDER BY end_time) AS top
  FROM totals
),
named AS (SELECT PULocationID, end_time, CAST(ceil(top / 1000) AS BIGINT) AS trips,
                 CAST(ceil(top / 1000) * 1000 - top AS INTEGER) AS DOLocationID FROM leaders),
marked AS (SELECT *, lag(DOLocationID) OVER (PARTITION BY PULocationID ORDER BY end_time) AS previous FROM named)
SELECT PULocationID, end_time AS valid_from, DOLocationID, trips FROM marked WHERE previous IS DISTINCT FROM DOLocationID"""

LIVE_DEPARTURES_JOB_SQL = f"""WITH sessions AS ({STREAM_LOCATION_SESSIONS_SQL}),
late AS ({STREAM_LATE_EVENT_REPORT_SQL})
SELECT 'total_started' AS family, CAST(NULL AS INTEGER) AS PULocationID, CAST(NULL AS TIMESTAMP) AS session_start,
       CAST(NULL AS TIMESTAMP) AS session_end, CAST(coalesce(sum(starts), 0) AS BIGINT) AS value FROM sessions
UNION ALL
SELECT 'started_by_location', PULocationID, NULL, NULL, CAST(sum(starts) AS BIGINT) FROM sessions GROUP BY PULocationID
UNION ALL
SELECT 'location_session', PULocationID, session_start, session_end, starts FROM sessions
UNION ALL
SELECT 'late_events', NULL, NULL, NULL, CAST(count(*) AS BIGINT) FROM late"""
