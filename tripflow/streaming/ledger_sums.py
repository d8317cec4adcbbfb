"""Keep per-key ledger sums current while new ledger files arrive.

The stream parses each new file's lines, folds them into a running
``groupBy(group).sum(value)`` held in the state store, and after every
micro-batch publishes the complete current result as a new committed run
named after the batch number. Spark's checkpoint records source progress and
state together, so a restart resumes after the last committed batch: nothing is
lost, and a replayed batch republishes the same absolute values rather than
adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.sources import store
from tripflow.sources.ledger import key_value_pairs


def running_sums(lines: DataFrame, key_field: int = 3, value_field: int = 2) -> DataFrame:
    """Streaming (or batch) ``group, value`` sums of the value field per key."""
    pairs = key_value_pairs(lines, key_field, value_field)
    return pairs.groupBy("group").agg(F.sum("value").cast("bigint").alias("value"))


def start_ledger_sums(
    lines: DataFrame,
    checkpoint: str,
    out_root: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    key_field: int = 3,
    value_field: int = 2,
) -> StreamingQuery:
    """Start the stream over ``lines`` (a streaming ``src_file, line`` frame)."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch, out_root, name=f"{batch_id:012d}")

    writer = (
        running_sums(lines, key_field, value_field)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
