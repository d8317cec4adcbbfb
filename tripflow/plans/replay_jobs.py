"""From raw trip files to live counters: load, split into events, publish, consume."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import events
from tripflow.plans import event_jobs, ingest_jobs
from tripflow.sources import store, topic
from tripflow.sources.tables import read_table, table_path
from tripflow.streaming import live_counts


def replay_files(files: DataFrame, root: str) -> DataFrame:
    """Run the whole chain over raw trip lines, keeping every step below ``root``.

    The typed trips and their events are stored, each event is published once, and the topic
    is read as a stream into counters. A rerun with the same ``root`` publishes and counts
    nothing again. Returns the published counters.
    """
    trips = ingest_jobs.lenient_load(files, f"{root}/trips")
    messages = events.event_messages(event_jobs.store_events(trips, f"{root}/events"))
    topic.publish_messages(messages, event_jobs.TRIP_TOPIC, topic_dir=f"{root}/topic")
    records = topic.record_files_stream(files.sparkSession, f"{root}/topic")
    return live_counts.run_until_caught_up(records, f"{root}/state", f"{root}/counters")


def history_replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active trips and route counts after all trips of ``trip_files`` went through the topic.

    Trip ids are line positions over all files. So each set of lines has a topic of its own: a
    rerun over the same lines continues there, while an added file starts a new one.
    """
    files = read_table(spark, base_dir, "trip_files")
    lines = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src_file", "line_no", "line"))).first()
    source = hashlib.sha256(f"{table_path(base_dir, 'trip_files')} {tuple(lines)}".encode()).hexdigest()[:16]
    return replay_files(files, f"{store.default_root(spark, 'replay')}/{source}")


HISTORY_REPLAY_JOB_SQL = f"""WITH events AS ({ingest_jobs.FILE_TRIP_EVENTS_SQL}),
trips AS (
  SELECT s.PULocationID, e.DOLocationID, e.event_time <= s.event_time + INTERVAL 24 HOUR AS ended
  FROM events s JOIN events e USING (trip_id) WHERE s.event_type = 'start' AND e.event_type = 'end'
)
SELECT 'total_active' AS family, NULL AS PULocationID, NULL AS DOLocationID,
       CAST(count(*) FILTER (WHERE NOT ended) AS BIGINT) AS value FROM trips
UNION ALL
SELECT 'active_by_location', PULocationID, NULL, count(*) FILTER (WHERE NOT ended) FROM trips GROUP BY PULocationID
UNION ALL
SELECT 'route', PULocationID, DOLocationID, count(*) FROM trips WHERE ended GROUP BY PULocationID, DOLocationID"""
