"""Live departures from the trip event topic, restartable without loss.

* **Sessions.** Per pickup zone, bursts of starts that end after 30 minutes of event time without
  one. They are kept as a table split by zone. A batch reduces its new starts to bursts and
  joins them with the sessions of the zones it touches: a late start extends a session or ties
  two together. The totals per zone and of all zones are sums over the sessions, so the three
  never disagree.
* **Late events.** An event is late if its time is over 30 minutes before the newest event time
  among all records that arrived before it, whatever their partition. Records are judged in
  order of arrival. Those that another partition may still precede wait for a later batch; the
  newest event time so far is carried along. Each late event is added to the report once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators import trip_feed
from tripflow.session import stage_table
from tripflow.sources import topic
from tripflow.sources.split_table import SplitTable
from tripflow.streaming.live_counts import run_batches, until_caught_up
from tripflow.streaming.live_events import distinct_events

SESSION_SCHEMA = "PULocationID INT, first_start TIMESTAMP_NTZ, last_start TIMESTAMP_NTZ, starts BIGINT"
LATE_SCHEMA = "partition INT, offset BIGINT, trip_id BIGINT, event_type STRING, event_time TIMESTAMP_NTZ, lag_seconds BIGINT"
#: ``kind`` is ``waiting`` (an event to judge), ``read`` (the last arrival read of a partition) or ``newest``.
JUDGING_SCHEMA = (
    "kind STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, trip_id BIGINT, event_type STRING, event_time TIMESTAMP_NTZ"
)
_EVENT = ["partition", "offset", "timestamp", "trip_id", "event_type", "event_time"]


def sessions_table(spark: SparkSession, root: str) -> SplitTable:
    """The sessions of all zones so far, split by zone."""
    return SplitTable(spark, f"{root}/sessions", SESSION_SCHEMA, ["PULocationID"])


def late_table(spark: SparkSession, root: str) -> SplitTable:
    """The report of late events that are settled."""
    return SplitTable(spark, f"{root}/late", LATE_SCHEMA, ["partition"], parts=1)


def _judging_table(spark: SparkSession, root: str) -> SplitTable:
    return SplitTable(spark, f"{root}/judging", JUDGING_SCHEMA, ["kind"], parts=1)


def start_sessions(records: DataFrame, root: str, available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
    """Keep the zone sessions below ``root`` current from a stream of topic records."""
    table = sessions_table(records.sparkSession, root)

    def apply(batch: DataFrame, step: int) -> None:
        if table.step < step:
            bursts = stage_table(trip_feed.start_bursts(batch), "start-bursts")
            table.merge(step, bursts, lambda known, new: trip_feed.join_bursts(known.unionByName(new)))

    return run_batches(distinct_events(records), apply, f"{root}/checkpoints/sessions", available_now, processing_time)


def _late_after(newest: DataFrame, events: DataFrame) -> DataFrame:
    """The late ones of ``events``, given the newest event time (no row or one) of all that arrived before."""
    first = newest.select(
        F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"), F.timestamp_seconds(F.lit(0)).alias("timestamp"),
        F.lit(None).cast("bigint").alias("trip_id"), F.lit(None).cast("string").alias("event_type"), "event_time",
    )
    return trip_feed.late_events(events.select(*_EVENT).unionByName(first))


def start_late_report(records: DataFrame, root: str, partitions: int = 1, available_now: bool = False,
                      processing_time: str = "10 seconds", patience: str | None = None) -> StreamingQuery:
    """Add each late event to the report below ``root`` once, from a stream of topic records.

    Every partition is read in the order of its offsets. Nothing is settled before ``partitions``
    of them were seen, nor beyond the last arrival read from the slowest one. With ``patience``,
    an interval such as ``1 hour``, a partition that is further behind the fastest one counts as
    silent and holds the others up no longer.
    """
    spark = records.sparkSession
    late, judging = late_table(spark, root), _judging_table(spark, root)

    def apply(batch: DataFrame, step: int) -> None:
        if judging.step >= step:
            return
        known = judging.read()
        events, _ = topic.decode(batch)
        waiting = stage_table(known.where("kind = 'waiting'").select(*_EVENT).unionByName(events.select(*_EVENT)), "events-to-judge")
        arrivals = known.where("kind = 'read'").select("partition", "timestamp").unionByName(batch.select("partition", "timestamp"))
        progress = stage_table(arrivals.groupBy("partition").agg(F.max("timestamp").alias("timestamp")), "partitions-read")
        slowest = F.min("timestamp")
        if patience is not None:
            slowest = F.greatest(slowest, F.max("timestamp") - F.expr(f"INTERVAL {patience}"))
        limit = progress.agg(F.when(F.count(F.lit(1)) >= partitions, slowest)).scalar()
        settled = waiting.where(F.col("timestamp") < limit)
        newest = known.where("kind = 'newest'").select("event_time")
        late.append(step, _late_after(newest, settled))
        newest = newest.unionByName(settled.select("event_time")).agg(F.max("event_time").alias("event_time")).where("event_time IS NOT NULL")
        still = waiting.where(F.coalesce(F.col("timestamp") >= limit, F.lit(True)))
        kinds = {"waiting": still, "read": progress, "newest": newest}
        rows = [df.withColumn("kind", F.lit(kind)) for kind, df in kinds.items()]
        judging.replace(step, rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True))

    return run_batches(records, apply, f"{root}/checkpoints/late", available_now, processing_time)


def late_report(spark: SparkSession, root: str) -> DataFrame:
    """All late events read so far: those settled, and the waiting ones as they stand now."""
    known = _judging_table(spark, root).read()
    waiting = _late_after(known.where("kind = 'newest'").select("event_time"), known.where("kind = 'waiting'"))
    return late_table(spark, root).read().unionByName(waiting)


def departures(spark: SparkSession, root: str) -> DataFrame:
    """``family, PULocationID, session_start, session_end, value`` from the published tables.

    Families: ``total_started``, ``started_by_location``, ``location_session`` and ``late_events``.
    """
    sessions = sessions_table(spark, root).read()
    end = F.col("last_start") + F.expr(f"INTERVAL {trip_feed.SESSION_GAP_MINUTES} MINUTES")
    counted = F.coalesce(F.sum("starts"), F.lit(0)).alias("value")
    families = {
        "total_started": sessions.agg(counted),
        "started_by_location": sessions.groupBy("PULocationID").agg(counted),
        "location_session": sessions.select("PULocationID", F.col("first_start").alias("session_start"), end.alias("session_end"), F.col("starts").alias("value")),
        "late_events": late_report(spark, root).agg(F.count(F.lit(1)).alias("value")),
    }
    empty = spark.createDataFrame([], "family STRING, PULocationID INT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, value BIGINT")
    for family, rows in families.items():
        empty = empty.unionByName(rows.withColumn("family", F.lit(family)), allowMissingColumns=True)
    return empty


def run_until_caught_up(records: DataFrame, root: str, partitions: int = 1) -> DataFrame:
    """Process everything available now through both streams; return the departures.

    Calling it again with the same ``root`` resumes where the last run stopped.
    """
    until_caught_up(start_sessions(records, root, available_now=True))
    until_caught_up(start_late_report(records, root, partitions, available_now=True))
    return departures(records.sparkSession, root)
