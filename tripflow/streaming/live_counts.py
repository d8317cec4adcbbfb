"""Live trip counters from the trip event topic, restartable without loss.

Counters (``family, PULocationID, DOLocationID, value``):

* ``total_active``: trips started and not yet ended;
* ``active_by_location``: the same per pickup zone, kept at 0 once emptied;
* ``route``: completed trips per (pickup zone, drop-off zone), never expiring.

Two tables split by key hash hold what must survive a micro-batch (``SplitTable``):

1. **trips**: the first start and the first end read of each trip, and the number of the batch
   that brought them. Open trips and ends without a start wait without limit, so no event comes
   too late, whatever partition it was held up in. A trip with both is remembered for
   ``REMEMBERED`` more, to recognise redelivered copies, and then forgotten.
2. **counters**: absolute values. A batch adds what its number stands for in the trips table: a
   start, or an event that completes a trip. Both changes of one trip are added together, so a
   gauge never goes below 0.

Each table takes every batch number once. A batch that is repeated after a crash therefore goes
on where it stopped. All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.events import popular_destinations
from tripflow.operators.trip_feed import MAX_TRIP
from tripflow.session import stage_table
from tripflow.sources import topic
from tripflow.sources.split_table import SplitTable

REMEMBERED = "24 hours"
"""How long after a trip was complete, by the time of reading, copies of its events are known as such.

Producers send copies within 30 minutes; the rest is for partitions that are read late."""
COUNTER_SCHEMA = "family STRING, PULocationID INT, DOLocationID INT, value BIGINT"
_EVENT = "STRUCT<step: BIGINT, arrival: TIMESTAMP, partition: INT, offset: BIGINT, at: TIMESTAMP_NTZ, zone: INT>"
TRIP_SCHEMA = f"trip_id BIGINT, start {_EVENT}, end {_EVENT}, complete_since TIMESTAMP"


def counters_table(spark: SparkSession, root: str) -> SplitTable:
    """The published counters, split by pickup zone."""
    return SplitTable(spark, root, COUNTER_SCHEMA, ["PULocationID"])


def trips_table(spark: SparkSession, state_root: str) -> SplitTable:
    """What is known of each trip, split by trip."""
    return SplitTable(spark, f"{state_root}/trips", TRIP_SCHEMA, ["trip_id"])


def run_batches(records: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start a stream that hands every micro-batch and its number to ``apply``."""
    writer = records.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merge_trips(known: DataFrame, new: DataFrame) -> DataFrame:
    """First start and first end of each trip; a trip that has both for long is dropped."""
    rows = known.unionByName(new, allowMissingColumns=True)
    merged = rows.groupBy("trip_id").agg(F.min("start").alias("start"), F.min("end").alias("end"), F.min("complete_since").alias("complete_since"))
    complete = F.col("start").isNotNull() & F.col("end").isNotNull()
    since = F.when(complete, F.coalesce("complete_since", F.current_timestamp()))
    merged = merged.withColumn("complete_since", since)
    return merged.where(since.isNull() | (since >= F.current_timestamp() - F.expr(f"INTERVAL {REMEMBERED}")))


def _sum_counters(known: DataFrame, changes: DataFrame) -> DataFrame:
    key = ["family", "PULocationID", "DOLocationID"]
    return known.unionByName(changes).groupBy(*key).agg(F.sum("value").alias("value"))


def _counter(family: str, value: Column, *zones: Column) -> Column:
    pickup, dropoff = (*zones, F.lit(None), F.lit(None))[:2]
    return F.struct(
        F.lit(family).alias("family"), pickup.cast("int").alias("PULocationID"),
        dropoff.cast("int").alias("DOLocationID"), value.cast("bigint").alias("value"),
    )


def counter_changes(trips: DataFrame, step: int) -> DataFrame:
    """What batch number ``step`` adds to the counters, from the trips it touched."""
    start, end = F.col("start"), F.col("end")
    ended = (end["at"] > start["at"]) & (end["at"] <= start["at"] + F.expr(f"INTERVAL {MAX_TRIP}"))
    completed = F.coalesce(ended & (F.greatest(start["step"], end["step"]) == step), F.lit(False))
    active = (start["step"] == step).cast("int") - completed.cast("int")
    zones = trips.where(start.isNotNull()).select(
        start["zone"].alias("pickup"), end["zone"].alias("dropoff"), completed.alias("completed"), active.alias("active"), (start["step"] == step).alias("started"),
    )
    zones = zones.where("started OR completed").groupBy("pickup", "dropoff").agg(F.sum("active").alias("active"), F.count_if("completed").alias("completed"))
    pickup, routes = F.col("pickup"), F.col("completed")
    rows = [
        _counter("total_active", F.col("active")), _counter("active_by_location", F.col("active"), pickup),
        F.when(routes > 0, _counter("route", routes, pickup, F.col("dropoff"))),
    ]
    changes = zones.select(F.explode(F.array_compact(F.array(*rows))).alias("c")).select("c.*")
    return changes.groupBy("family", "PULocationID", "DOLocationID").agg(F.sum("value").alias("value"))


def start_counters(records: DataFrame, state_root: str, counters_root: str, available_now: bool = False,
                   processing_time: str = "10 seconds") -> StreamingQuery:
    """Keep the counters at ``counters_root`` current from a stream of topic records."""
    spark = records.sparkSession
    trips, counters = trips_table(spark, state_root), counters_table(spark, counters_root)

    def apply(batch: DataFrame, step: int) -> None:
        if trips.step < step:
            events, _ = topic.decode(batch)
            is_start = F.col("event_type") == "start"
            event = F.struct(
                F.lit(step).cast("bigint").alias("step"), F.col("timestamp").alias("arrival"), "partition", "offset",
                F.col("event_time").alias("at"), F.when(is_start, F.col("PULocationID")).otherwise(F.col("DOLocationID")).alias("zone"),
            )
            first = events.groupBy("trip_id").agg(F.min(F.when(is_start, event)).alias("start"), F.min(F.when(~is_start, event)).alias("end"))
            trips.merge(step, stage_table(first, "trip-events"), _merge_trips)
        if counters.step < step:
            counters.merge(step, stage_table(counter_changes(trips.read(), step), "counter-changes"), _sum_counters)

    return run_batches(records, apply, f"{state_root}/checkpoint", available_now, processing_time)


def run_until_caught_up(records: DataFrame, state_root: str, counters_root: str) -> DataFrame:
    """Process everything available now; return the counters.

    Calling it again with the same ``state_root`` resumes where the last run stopped.
    """
    until_caught_up(start_counters(records, state_root, counters_root, available_now=True))
    return counters_table(records.sparkSession, counters_root).read()


def popular_destination(counters: DataFrame, origin: int) -> DataFrame:
    """The drop-off zone that most trips from ``origin`` went to, read from published counters."""
    routes = counters.where((F.col("family") == "route") & (F.col("PULocationID") == origin))
    return popular_destinations(routes.select("PULocationID", "DOLocationID", F.col("value").alias("trips")))


def look_up_destination(spark: SparkSession, counters_root: str, origin: int) -> DataFrame:
    """The same from the counters at ``counters_root``; only the part that holds ``origin`` is read."""
    return popular_destination(counters_table(spark, counters_root).lookup(PULocationID=origin), origin)
