"""Trips to trip events, and the trip-level counts derived from them.

A trip that lasts more than a minute becomes two events: a *start* carrying the
vendor, pickup time and pickup zone, and an *end* carrying the other 14 trip
columns. ``F.inline(F.array(start, end))`` emits both rows from one pass over
the trips, with no union of two scans. Events order by event time, then trip,
then start before end; that order is total.

Counts over trips are taken over *distinct* trips. Rows sharing a trip_id are
identical copies, so the filters run first (pushed into the Parquet scan where
possible) and only the few columns a count needs are deduplicated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trip_math import duration_micros, duration_seconds, longer_than
from tripflow.operators.ordered import ordered_scan
from tripflow.schemas import DROPOFF, END_COLUMNS, EVENT_COLUMNS, PICKUP, START_COLUMNS, TRIP_CSV_COLUMNS

MIN_TRIP_SECONDS = 60


def event_order() -> list[Column]:
    """Event time, then trip, then ``start`` before ``end``: a total order."""
    return [F.col("event_time").asc(), F.col("trip_id").asc(), F.col("event_type").desc()]


def keep_trips(trips: DataFrame, seconds: int = MIN_TRIP_SECONDS, inclusive: bool = False) -> DataFrame:
    """Trips lasting strictly more than ``seconds`` (at least, with ``inclusive``).

    NULL times, zero and negative durations never pass.
    """
    if inclusive:
        keep = F.coalesce(duration_micros() >= F.lit(seconds * 1_000_000), F.lit(False))
    else:
        keep = longer_than(seconds)
    return trips.where(keep)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id; copies of a trip are identical, so any one is kept."""
    return trips.dropDuplicates(["trip_id"])


def _event_struct(trips: DataFrame, kind: str, time_col: str, carried: list[str]) -> Column:
    types = {f.name: f.dataType for f in trips.schema.fields}
    fields = [
        F.col("trip_id").alias("trip_id"),
        F.lit(kind).alias("event_type"),
        F.col(time_col).alias("event_time"),
    ]
    for c in TRIP_CSV_COLUMNS:
        if c not in types:
            continue
        value = F.col(c) if c in carried else F.lit(None).cast(types[c])
        fields.append(value.alias(c))
    return F.struct(*fields)


def trip_events(trips: DataFrame, start_columns: list[str] | None = None,
                end_columns: list[str] | None = None, only_when: Column | None = None) -> DataFrame:
    """Two rows per trip: ``trip_id, event_type, event_time`` and the trip columns,
    NULL where the event does not carry them. Trip columns absent from the input
    are left out.

    ``only_when`` keeps just the trips for which it is true. It is applied inside
    the generator rather than as a filter: when the trip columns are costly
    expressions (parsed text), a filter would be pushed below them and repeat
    that work, while the generator reads them once from the projection below.
    """
    starts = start_columns or START_COLUMNS
    ends = end_columns or END_COLUMNS
    pair = F.array(
        _event_struct(trips, "start", PICKUP, starts),
        _event_struct(trips, "end", DROPOFF, ends),
    )
    if only_when is not None:
        pair = F.when(only_when, pair)  # a NULL array generates no rows
    out = trips.select(F.inline(pair))
    return out.select(*[c for c in EVENT_COLUMNS if c in out.columns])


def build_events(trips: DataFrame) -> DataFrame:
    """Events of the distinct trips that last more than a minute."""
    return trip_events(distinct_trips(keep_trips(trips)))


def short_trip_audit(trips: DataFrame) -> DataFrame:
    """Distinct trips the reshape drops, with ``duration_seconds`` and a reason."""
    seconds = duration_seconds()
    reason = (
        F.when(F.col(PICKUP).isNull() | F.col(DROPOFF).isNull(), "missing_time")
        .when(seconds < 0, "negative")
        .when(seconds == 0, "zero")
        .otherwise("under_minute")
    )
    dropped = trips.where(~longer_than(MIN_TRIP_SECONDS))
    return distinct_trips(
        dropped.select("trip_id", seconds.cast("double").alias("duration_seconds"), reason.alias("reason"))
    )


def events_page(events: DataFrame, offset: int = 0, limit: int = 32) -> DataFrame:
    """One page of the time-ordered events with its 1-based ``position``.

    Planned as a per-task top-k plus a final merge (no full sort); the window
    that numbers the page only sees ``limit`` rows.
    """
    page = events.orderBy(*event_order()).offset(offset).limit(limit)
    number = F.row_number().over(Window.orderBy(*event_order())) + F.lit(offset)
    return page.withColumn("position", number.cast("int"))


def active_trips_at(trips: DataFrame, instant: datetime) -> DataFrame:
    """One row: distinct kept trips under way at ``instant`` (pickup <= t < dropoff)."""
    t = F.lit(instant).cast("timestamp_ntz")
    running = keep_trips(trips).where((F.col(PICKUP) <= t) & (F.col(DROPOFF) > t))
    return running.agg(F.count_distinct("trip_id").alias("active_trips"))


def active_by_zone_at(trips: DataFrame, instant: datetime) -> DataFrame:
    """Per pickup zone with a kept trip started by ``instant``: trips still under way."""
    t = F.lit(instant).cast("timestamp_ntz")
    started = keep_trips(trips).where(F.col(PICKUP) <= t).select("trip_id", "PULocationID", DROPOFF)
    return distinct_trips(started).groupBy("PULocationID").agg(
        F.count_if(F.col(DROPOFF) > t).alias("active_trips")
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Distinct kept trips per (pickup zone, drop-off zone)."""
    routes = distinct_trips(keep_trips(trips).select("trip_id", "PULocationID", "DOLocationID"))
    return routes.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))


def zone_durations(trips: DataFrame) -> DataFrame:
    """Per pickup zone: the kept trips (over a minute, one per trip_id), their
    mean and their longest duration in seconds.

    Copies of a trip are dropped by a shuffle on trip_id before the zone
    grouping; the zone aggregate is then combined per task, so a zone holding a
    large share of all pickups still sends one partial row per task.
    """
    kept = distinct_trips(keep_trips(trips).select("trip_id", "PULocationID", PICKUP, DROPOFF))
    seconds = duration_seconds()
    return kept.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(seconds).cast("double").alias("avg_duration_seconds"),
        F.max(seconds).cast("double").alias("max_duration_seconds"),
    )


def peak_active(trips: DataFrame) -> DataFrame:
    """The most kept trips ever under way at once, and when that was first so.

    One row per pickup zone, and one with a NULL zone for all zones together. A trip that
    ends at the very moment another starts does not overlap it.
    """
    kept = distinct_trips(keep_trips(trips).select("trip_id", "PULocationID", PICKUP, DROPOFF))
    moves = F.array(*(F.struct(F.col(at).alias("at"), F.lit(d).cast("bigint").alias("d")) for at, d in ((PICKUP, 1), (DROPOFF, -1))))
    changes = kept.select("PULocationID", F.inline(moves)).rollup("at", "PULocationID").agg(F.sum("d").alias("d"))
    level = ordered_scan(changes.where(F.col("at").isNotNull()), ["PULocationID"], [F.col("at")], "d", "level")
    peak = level.groupBy("PULocationID").agg(F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("peak"))
    return peak.select("PULocationID", (-F.col("peak.below")).alias("peak_active"), F.col("peak.at").alias("peak_time"))


def popular_destinations(routes: DataFrame) -> DataFrame:
    """Per origin, the destination with most trips; ties go to the lowest zone.

    A grouped ``max`` over ``(trips, -destination)``, so no window or sort.
    """
    best = routes.groupBy("PULocationID").agg(
        F.max(F.struct(F.col("trips"), (-F.col("DOLocationID")).alias("neg_do"))).alias("_best")
    )
    return best.select(
        "PULocationID",
        (-F.col("_best.neg_do")).cast("int").alias("DOLocationID"),
        F.col("_best.trips").alias("trips"),
    )


def iso_text(c: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are not 0.

    The wall-clock time is written as stored, whatever the session's time zone.
    """
    text = F.replace(c.cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))
    return F.when(F.char_length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def event_messages(events: DataFrame) -> DataFrame:
    """``trip_id, event_type, key, value``: the event as topic message text.

    ``key`` is the trip id in decimal; ``value`` is a JSON object of trip_id and
    the non-NULL trip columns the event carries, times as ISO text. The event
    type and any storage id are not part of the payload.
    """
    start_fields = ["trip_id", *START_COLUMNS]
    end_fields = ["trip_id", *END_COLUMNS]

    def payload(names: list[str]) -> Column:
        cols = []
        for n in names:
            if n not in events.columns:
                continue
            cols.append((iso_text(F.col(n)) if n in (PICKUP, DROPOFF) else F.col(n)).alias(n))
        return F.to_json(F.struct(*cols))

    value = F.when(F.col("event_type") == "start", payload(start_fields)).otherwise(payload(end_fields))
    return events.select(
        "trip_id", "event_type", F.col("trip_id").cast("string").alias("key"), value.alias("value")
    )
