"""The most popular destination of each pickup zone, now or at any earlier moment, from the trip event topic.

Each micro-batch of finished trips is reduced to counts per pair of zones and moment of arrival.
These are appended to a table split by pickup zone, so a batch costs what it brings, however
long the history is. A look-up reads the part of one zone and derives its answers from the
counts. A trip that is read late thereby corrects the answers for all moments after its end.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.trip_feed import destination_history
from tripflow.sources.split_table import SplitTable
from tripflow.streaming.live_counts import run_batches, until_caught_up
from tripflow.streaming.live_events import finished_trips

ARRIVAL_SCHEMA = "PULocationID INT, DOLocationID INT, end_time TIMESTAMP_NTZ, trips BIGINT"


def arrivals_table(spark: SparkSession, root: str) -> SplitTable:
    """Trips per pair of zones and moment of arrival, split by pickup zone."""
    return SplitTable(spark, f"{root}/arrivals", ARRIVAL_SCHEMA, ["PULocationID"])


def start_arrivals(records: DataFrame, root: str, available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
    """Keep the arrivals below ``root`` current from a stream of topic records."""
    table = arrivals_table(records.sparkSession, root)

    def apply(batch: DataFrame, step: int) -> None:
        table.append(step, batch.groupBy("PULocationID", "DOLocationID", "end_time").agg(F.count(F.lit(1)).alias("trips")))

    return run_batches(finished_trips(records), apply, f"{root}/checkpoint", available_now, processing_time)


def run_until_caught_up(records: DataFrame, root: str) -> DataFrame:
    """Process everything available now; return the history of all zones.

    Calling it again with the same ``root`` resumes where the last run stopped.
    """
    until_caught_up(start_arrivals(records, root, available_now=True))
    return destination_history(arrivals_table(records.sparkSession, root).read())


def look_up(spark: SparkSession, root: str, origin: int, at: datetime | None = None) -> DataFrame:
    """The most popular destination of ``origin`` at the wall-clock time ``at``, or now; no row for an unknown zone."""
    history = destination_history(arrivals_table(spark, root).lookup(PULocationID=origin))
    if at is not None:
        history = history.where(F.col("valid_from") <= F.lit(at).cast("timestamp_ntz"))
    return history.orderBy(F.desc("valid_from")).limit(1)
