"""Counts over the decoded trip event feed, evaluated over a whole topic.

These are the final values of the live counters (see
``tripflow.streaming.live_counts``) computed in one batch pass, plus audits
that look at the feed as a whole: redeliveries, late arrivals, idle zones.

* Deduplication keeps one copy per (trip_id, event_type): the first to arrive.
* Pairing a start with its end is a grouping by trip_id, not a join: events
  are hash-partitioned by trip_id once, and both the per-event deduplication
  and the per-trip pairing reuse that partitioning.
* Nothing is windowed over a zone's whole history: sessions are built from
  30-minute buckets (at most one row per zone per half hour), and running
  levels and maxima go through ``ordered_scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.ordered import ordered_scan
from tripflow.schemas import DROPOFF, END_COLUMNS, PICKUP, START_COLUMNS, TRIP_CSV_COLUMNS, TRIP_DEFAULTS, TRIP_TYPES

MAX_TRIP = "24 hours"
SESSION_GAP_MINUTES = 30
LATE_AFTER_MINUTES = 30
_MICROS_PER_MINUTE = 60_000_000


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock (NTZ) time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def arrival_order(prefix: str = "") -> Column:
    """Arrival order of a record: broker time, then partition, then offset."""
    return F.struct(
        F.col(f"{prefix}timestamp").alias("timestamp"),
        F.col(f"{prefix}partition").alias("partition"),
        F.col(f"{prefix}offset").alias("offset"),
    )


def by_trip(events: DataFrame) -> DataFrame:
    """Hash-partition decoded events by trip_id, so per-event and per-trip
    groupings that follow need no further shuffle."""
    return events.repartition("trip_id")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per (trip_id, event_type), from the first copy to arrive.

    Returns ``trip_id, event_type, event_time, PULocationID, DOLocationID``
    with the zone the event carries (pickup zone on a start, drop-off zone on
    an end) and the other zone NULL.
    """
    first = F.min_by(
        F.struct("event_time", "PULocationID", "DOLocationID"), arrival_order()
    ).alias("_e")
    deduped = events.groupBy("trip_id", "event_type").agg(first)
    is_start = F.col("event_type") == "start"
    return deduped.select(
        "trip_id",
        "event_type",
        F.col("_e.event_time").alias("event_time"),
        F.when(is_start, F.col("_e.PULocationID")).alias("PULocationID"),
        F.when(~is_start, F.col("_e.DOLocationID")).alias("DOLocationID"),
    )


def started_trips(deduped: DataFrame, max_trip: str = MAX_TRIP) -> DataFrame:
    """One row per trip with a start; ``end_time`` is NULL while the trip is active.

    A trip has ended if its end comes strictly after the start and at most ``max_trip``
    later. Arrival order plays no part.
    """
    is_start = F.col("event_type") == "start"
    per_trip = deduped.groupBy("trip_id").agg(
        F.max(F.when(is_start, F.col("event_time"))).alias("start_time"),
        F.max(F.when(~is_start, F.col("event_time"))).alias("end_time"),
        F.max(F.when(is_start, F.col("PULocationID"))).alias("PULocationID"),
        F.max(F.when(~is_start, F.col("DOLocationID"))).alias("DOLocationID"),
    )
    ended = (F.col("end_time") > F.col("start_time")) & (
        F.col("end_time") <= F.col("start_time") + F.expr(f"INTERVAL {max_trip}")
    )
    return per_trip.where(F.col("start_time").isNotNull()).select(
        "trip_id", "PULocationID", "DOLocationID", "start_time", F.when(ended, F.col("end_time")).alias("end_time")
    )


def pair_trips(deduped: DataFrame, max_trip: str = MAX_TRIP) -> DataFrame:
    """The started trips that have ended, with both zones and times."""
    return started_trips(deduped, max_trip).where(F.col("end_time").isNotNull())


def rebuild_trips(events: DataFrame) -> DataFrame:
    """Trip rows put together from their decoded start and end events.

    Of several copies of an event the first to arrive counts. If a trip has no event of one
    kind, the columns of that event take the defaults of the trips table. A field that is
    missing from an event that did arrive stays NULL.
    """

    def first(kind: str, columns: list[str]) -> Column:
        arrival = F.when(F.col("event_type") == kind, arrival_order())
        fields = [F.col("event_time").alias(c) if c in (PICKUP, DROPOFF) else F.col(c) for c in columns]
        return F.min_by(F.struct(*fields), arrival).alias(kind)

    # The ordering is NULL on rows of the other kind, so a trip without the event gets NULL.
    trips = events.groupBy("trip_id").agg(first("start", START_COLUMNS), first("end", END_COLUMNS))
    columns = []
    for c in TRIP_CSV_COLUMNS:
        event = F.col("start" if c in START_COLUMNS else "end")
        value = event[c]
        if c == "store_and_fwd_flag":
            value = F.when(value, "Y").when(~value, "N")
        default = F.lit(TRIP_DEFAULTS.get(c))
        columns.append(F.when(event.isNull(), default).otherwise(value).cast(TRIP_TYPES[c]).alias(c))
    return trips.select("trip_id", *columns)


def starts_of(deduped: DataFrame) -> DataFrame:
    return deduped.where(F.col("event_type") == "start")


def trips_started(deduped: DataFrame) -> DataFrame:
    return starts_of(deduped).agg(F.count(F.lit(1)).alias("trips_started"))


def starts_by_zone(deduped: DataFrame) -> DataFrame:
    return starts_of(deduped).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips_started"))


def zone_departures(deduped: DataFrame, minutes: int = 15) -> DataFrame:
    """Started trips per pickup zone and window of ``minutes``; windows do not overlap.

    A start on a boundary belongs to the window that begins there.
    """
    windowed = starts_of(deduped).groupBy("PULocationID", F.window("event_time", f"{minutes} minutes").alias("w"))
    counted = windowed.agg(F.count(F.lit(1)).alias("trips_started"))
    return counted.select("PULocationID", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips_started")


def active_trips(trips: DataFrame) -> DataFrame:
    """How many of the started ``trips`` have not ended, as one row."""
    return trips.agg(F.count_if(F.col("end_time").isNull()).alias("active_trips"))


def active_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone of the started ``trips``: those that have not ended, or 0."""
    return trips.groupBy("PULocationID").agg(F.count_if(F.col("end_time").isNull()).alias("active_trips"))


def route_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))


def destination_history(arrivals: DataFrame) -> DataFrame:
    """When the most popular destination of each pickup zone changed, and to which zone.

    ``arrivals`` has ``PULocationID, DOLocationID, end_time, trips``: how many trips between two
    zones ended at a moment, in any number of rows. Returns ``PULocationID, valid_from,
    DOLocationID, trips``, where ``trips`` went to the new destination by then. Ties go to the
    lowest zone.

    Totals only grow, so the leader is the largest total so far. Leaders are followed within an
    hour of a zone, starting from the leader of the hours before; no task needs a whole zone.
    """
    moments = arrivals.where(F.col("end_time").isNotNull()).groupBy("PULocationID", "DOLocationID", "end_time").agg(F.sum("trips").alias("trips"))
    totals = ordered_scan(moments, ["PULocationID", "DOLocationID"], [F.col("end_time")], "trips", "total")
    top = F.max(F.struct(F.col("total").cast("bigint").alias("trips"), (-F.col("DOLocationID")).alias("neg_do"))).alias("top")
    tops = totals.groupBy("PULocationID", F.date_trunc("hour", "end_time").cast("timestamp_ntz").alias("hour"), "end_time").agg(top)
    hours = tops.groupBy(F.col("PULocationID").alias("zone"), F.col("hour").alias("of_hour")).agg(F.max("top").alias("top"))
    earlier = Window.partitionBy("zone").orderBy("of_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("zone", "of_hour", F.max("top").over(earlier).alias("before"))
    led = tops.join(hours, F.col("PULocationID").eqNullSafe(F.col("zone")) & (F.col("hour") == F.col("of_hour")))
    within = Window.partitionBy("PULocationID", "hour").orderBy("end_time")
    led = led.withColumn("leader", F.greatest("before", F.max("top").over(within)))
    led = led.withColumn("previous", F.coalesce(F.lag("leader").over(within), "before"))
    changed = led.where(F.col("previous").isNull() | ~F.col("previous.neg_do").eqNullSafe(F.col("leader.neg_do")))
    return changed.select(
        "PULocationID", F.col("end_time").alias("valid_from"), (-F.col("leader.neg_do")).cast("int").alias("DOLocationID"), F.col("leader.trips").alias("trips")
    )


def start_bursts(deduped: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Starts reduced to ``PULocationID, first_start, last_start, starts`` per zone and gap-wide time bucket.

    Two starts in one bucket are never more than a gap apart, so a bucket lies inside one session.
    """
    gap = gap_minutes * _MICROS_PER_MINUTE
    starts = starts_of(deduped).where(F.col("event_time").isNotNull())
    buckets = starts.groupBy("PULocationID", F.floor(epoch_micros(F.col("event_time")) / F.lit(gap)).alias("_bucket"))
    return buckets.agg(
        F.min("event_time").alias("first_start"), F.max("event_time").alias("last_start"), F.count(F.lit(1)).alias("starts")
    ).drop("_bucket")


def join_bursts(bursts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Chain the bursts of each zone into sessions of the same columns.

    A burst opens a new session when its first start comes more than a gap after every earlier
    one. The input may hold sessions found before: a late burst then extends one or joins two.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    w = Window.partitionBy("PULocationID").orderBy("first_start", "last_start")
    reached = F.max("last_start").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("first_start") > reached + gap), 1).otherwise(0)
    numbered = bursts.withColumn("_opens", opens).withColumn(
        "_session", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("PULocationID", "_session").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"), F.sum("starts").cast("bigint").alias("starts")
    ).drop("_session")


def zone_sessions(deduped: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Bursts of starts per pickup zone that end after ``gap_minutes`` without a start."""
    sessions = join_bursts(start_bursts(deduped, gap_minutes), gap_minutes)
    end = F.col("last_start") + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    return sessions.select("PULocationID", F.col("first_start").alias("session_start"), end.alias("session_end"), "starts")


def late_events(events: DataFrame, late_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Decoded records whose event time trails the newest event time seen
    strictly earlier in arrival order by more than ``late_minutes``.

    Every record, redelivered copies included, is judged on its own. The
    running maximum over the whole topic comes from ``ordered_scan``.
    """
    keyed = events.select(
        "partition", "offset", "timestamp", "trip_id", "event_type", "event_time",
        epoch_micros(F.col("event_time")).alias("_t"),
    )
    scanned = ordered_scan(
        keyed, [], [F.col("timestamp"), F.col("partition"), F.col("offset")], "_t", "_newest_before",
        op="max", inclusive=False,
    )
    lag = F.col("_newest_before") - F.col("_t")
    return scanned.where(lag > F.lit(late_minutes * _MICROS_PER_MINUTE)).select(
        "partition", "offset", "trip_id", "event_type", "event_time",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def delivery_audit(parsed: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per topic partition: records, undecodable ones, redelivered copies and offset range.

    A decodable record is a copy when its (trip_id, event_type) arrived
    earlier anywhere in the topic. Each key has exactly one first arrival, so
    copies per partition are its decodable records minus the first arrivals it
    holds; both are plain aggregations, with no join of records to records.
    """
    per_partition = parsed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("undecodable"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    firsts = (
        decoded.groupBy("trip_id", "event_type")
        .agg(F.min(arrival_order()).alias("_first"))
        .groupBy(F.col("_first.partition").alias("partition"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    copies = F.col("messages") - F.col("undecodable") - F.coalesce(F.col("_firsts"), F.lit(0))
    return per_partition.join(firsts, "partition", "left").select(
        "partition", "messages", "undecodable", copies.cast("bigint").alias("copies"), "first_offset", "last_offset"
    )


def idle_moments(trips: DataFrame) -> DataFrame:
    """Moments, in event time, when a pickup zone's active-trip count returns to 0.

    Each of the started ``trips`` adds 1 to its zone at its start time and takes 1
    away at its end time. Changes at one instant are summed first, then the
    zone's level is a running total (``ordered_scan``). A moment is reported
    when trips ended there and the level after it is 0; ``next_start`` is the
    zone's next start, NULL when none follows.
    """
    start = F.struct(F.col("start_time").alias("at"), F.lit(1).alias("d"), F.lit(1).alias("s"))
    end = F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("d"), F.lit(0).alias("s"))
    changes = trips.select("PULocationID", F.inline(F.array(start, end))).where(F.col("at").isNotNull())
    per_instant = changes.groupBy("PULocationID", "at").agg(
        F.sum("d").alias("delta"),
        F.sum("s").alias("started"),
        F.count_if(F.col("d") < 0).alias("ended_trips"),
    )
    level = ordered_scan(per_instant, ["PULocationID"], [F.col("at")], "delta", "level", op="sum")
    # Next start: a running maximum of -time over later instants that hold a start.
    no_start = F.lit(-(2**62))
    marked = level.withColumn(
        "_neg_start", F.when(F.col("started") > 0, -epoch_micros(F.col("at"))).otherwise(no_start)
    )
    ahead = ordered_scan(
        marked, ["PULocationID"], [F.col("at").desc()], "_neg_start", "_next", op="max", inclusive=False
    )
    next_start = F.when(
        F.col("_next").isNotNull() & (F.col("_next") > no_start),
        F.timestamp_add("MICROSECOND", (-F.col("_next")).cast("bigint"),
                        F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )
    return ahead.where((F.col("level") == 0) & (F.col("ended_trips") > 0)).select(
        "PULocationID",
        F.col("at").alias("idle_at"),
        F.col("ended_trips").cast("bigint").alias("ended_trips"),
        next_start.alias("next_start"),
    )
