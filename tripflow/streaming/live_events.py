"""Streams of rows from the trip event topic: events without copies, and finished trips.

Both write Parquet files that hold every row exactly once, also after a stop. Their watermark
follows the time of reading. So no event is ever dropped as late, however far behind its
partition is read; the watermark only says when a key may be forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.trip_feed import MAX_TRIP
from tripflow.sources import topic

REMEMBERED = "24 hours"
"""How long after reading an event its copies are known as such; producers send them within 30 minutes."""
DISTINCT_SCHEMA = "trip_id BIGINT, event_type STRING, event_time TIMESTAMP_NTZ, PULocationID INT, DOLocationID INT"
PAIR_SCHEMA = "trip_id BIGINT, PULocationID INT, DOLocationID INT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ"


def _first_copies(records: DataFrame, remembered: str) -> DataFrame:
    events, _ = topic.decode(records)
    is_start = F.col("event_type") == "start"
    events = events.select(
        "trip_id", "event_type", "event_time",
        F.when(is_start, F.col("PULocationID")).alias("PULocationID"), F.when(~is_start, F.col("DOLocationID")).alias("DOLocationID"),
        F.current_timestamp().alias("read_at"),
    )
    return events.withWatermark("read_at", remembered).dropDuplicatesWithinWatermark(["trip_id", "event_type"])


def distinct_events(records: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """A stream of the events in ``records`` (``DISTINCT_SCHEMA``), without redelivered copies."""
    return _first_copies(records, remembered).drop("read_at")


def finished_trips(records: DataFrame, patience: str = "48 hours") -> DataFrame:
    """A stream of the trips that ended within a day of their start (``PAIR_SCHEMA``), each once.

    Start and end may be read in either order, at most ``patience`` apart. After that time an
    event without a partner is forgotten; the live counters wait without limit.
    """
    events = _first_copies(records, patience)
    starts = events.where("event_type = 'start'").select("trip_id", "PULocationID", F.col("event_time").alias("start_time"), F.col("read_at").alias("start_read"))
    ends = events.where("event_type = 'end'").select(F.col("trip_id").alias("ended"), "DOLocationID", F.col("event_time").alias("end_time"), F.col("read_at").alias("end_read"))
    wait = F.expr(f"INTERVAL {patience}")
    meets = (
        (F.col("trip_id") == F.col("ended"))
        & F.col("end_read").between(F.col("start_read") - wait, F.col("start_read") + wait)
        & (F.col("end_time") > F.col("start_time"))
        & (F.col("end_time") <= F.col("start_time") + F.expr(f"INTERVAL {MAX_TRIP}"))
    )
    return starts.join(ends, meets).select("trip_id", "PULocationID", "DOLocationID", "start_time", "end_time")


def start_log(rows: DataFrame, root: str, available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
    """Append a stream of rows to the Parquet files below ``root``, each row exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", f"{root}/rows")
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
