"""Per-trip arithmetic: tip share, duration and speed.

Divisions use ``try_divide`` so a zero divisor gives NULL instead of failing an
ANSI-mode job. Money stays DECIMAL, so ``tip / total`` is exact to 15 places
before any rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schemas import DROPOFF, PICKUP

REPORT_DECIMAL = T.DecimalType(10, 4)
MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_SECOND = 1_000_000.0


def tip_share(tip: str = "tip_amount", total: str = "total_amount") -> Column:
    """``tip / total`` as an exact decimal; NULL when total is 0 or either is NULL."""
    return F.try_divide(F.col(tip), F.col(total))


def round4(c: Column) -> Column:
    """Round to 4 places, half away from zero, typed DECIMAL(10,4)."""
    return F.round(c, 4).cast(REPORT_DECIMAL)


def duration_micros(start: str = PICKUP, end: str = DROPOFF) -> Column:
    """``end - start`` in microseconds (negative when end precedes start)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def duration_seconds(start: str = PICKUP, end: str = DROPOFF) -> Column:
    return duration_micros(start, end) / F.lit(MICROS_PER_SECOND)


def trip_minutes(start: str = PICKUP, end: str = DROPOFF) -> Column:
    """Duration in fractional minutes; NULL if either time is NULL."""
    return duration_micros(start, end) / F.lit(MICROS_PER_MINUTE)


def trip_speed(distance: str = "trip_distance", minutes: Column | None = None) -> Column:
    """Distance per minute; NULL when minutes is 0 or NULL or distance is NULL."""
    return F.try_divide(F.col(distance), trip_minutes() if minutes is None else minutes)


def longer_than(seconds: int, start: str = PICKUP, end: str = DROPOFF) -> Column:
    """True when the trip lasts strictly more than ``seconds``; NULL times give False."""
    return F.coalesce(
        duration_micros(start, end) > F.lit(int(seconds * MICROS_PER_SECOND)),
        F.lit(False),
    )
