"""The trip event topic: publishing events and decoding topic records.

Records have the Kafka source's shape (topic, partition, offset, timestamp,
key, value), whether they come from a live broker (``readStream.format("kafka")``)
or from a table or directory of captured records. Decoding is one built-in
``from_json`` plus column tests, so it runs the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.schemas import DROPOFF, EVENT_JSON_SCHEMA, MESSAGE_SCHEMA, PICKUP
from tripflow.sources import store
from tripflow.sources.split_table import SplitTable

# Only the trip id must be a number. The other fields are read as text and converted one by
# one, so an odd value in one of them costs that value and not the message.
_END = "_end"
_DECODE_SCHEMA = T.StructType([
    *(T.StructField(f.name, f.dataType if f.name == "trip_id" else T.StringType()) for f in EVENT_JSON_SCHEMA.fields),
    T.StructField(_END, T.BooleanType()),
])
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.]\d{1,9})?)?$"


def _sealed(value: Column) -> Column:
    """The JSON text with a last field ``_end`` added before its closing brace.

    The parser stops at the end of the first object and ignores what follows. It meets
    ``_end`` only if that object ends where the text ends.
    """
    text = F.rtrim(value.cast("string"), F.lit(" \t\r\n"))
    whole = F.is_valid_utf8(text) & F.endswith(text, F.lit("}"))
    return F.when(whole, F.concat(F.substring(text, F.lit(1), F.char_length(text) - 1), F.lit(f',"{_END}":true}}')))


def _event_time(text: Column) -> Column:
    """Wall-clock time of ISO text with a date and a time of day; NULL for any other text."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def _typed(text: Column, kind: T.DataType) -> Column:
    """A field's text as ``kind``, or NULL; whole numbers may be written like ``1.0``."""
    if isinstance(kind, T.IntegerType):
        number = text.try_cast("double")
        return F.when(number == F.floor(number), number.try_cast("int"))
    return text.try_cast(kind)


def _reason(j: Column) -> Column:
    has_start = j[PICKUP].isNotNull()
    has_end = j[DROPOFF].isNotNull()
    return (
        F.when(j.isNull() | j[_END].isNull(), "not_json")
        .when(j["trip_id"].isNull(), "no_trip_id")
        .when(has_start & has_end, "both_times")
        .when(~has_start & ~has_end, "no_time")
        .when(_event_time(F.coalesce(j[PICKUP], j[DROPOFF])).isNull(), "bad_time")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add the parsed payload ``_j`` and ``reject_reason`` (NULL when decodable)."""
    j = F.from_json(_sealed(F.col("value")), _DECODE_SCHEMA, _STRICT_JSON)
    return records.withColumn("_j", j).withColumn("reject_reason", _reason(F.col("_j")))


def _rows_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds.

    Written as a generator over a one-element array instead of a filter: a
    filter on ``reject_reason`` would be pushed below the projection that
    parses the JSON and repeat ``from_json`` inside the predicate, while the
    generator reads the parsed column once.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def decoded_events(parsed: DataFrame) -> DataFrame:
    """Typed events of the decodable records.

    ``event_type`` is ``start`` when the payload has a pickup time and ``end``
    when it has a drop-off time; ``event_time`` is that time read as wall-clock
    (TIMESTAMP_NTZ). The broker ``timestamp`` (arrival time) is kept for
    arrival-order logic and watermarks.
    """
    j = F.col("_j")
    is_start = j[PICKUP].isNotNull()
    carried = [f for f in EVENT_JSON_SCHEMA.fields if f.name not in ("trip_id", PICKUP, DROPOFF)]
    fields = [_typed(j[f.name], f.dataType).alias(f.name) for f in carried]
    return _rows_where(
        parsed,
        F.col("reject_reason").isNull(),
        [
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
            F.col("timestamp").alias("timestamp"),
            j["trip_id"].alias("trip_id"),
            F.when(is_start, "start").otherwise("end").alias("event_type"),
            _event_time(F.coalesce(j[PICKUP], j[DROPOFF])).alias("event_time"),
            *fields,
        ],
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records that are not valid event JSON, with partition, offset and reason."""
    return _rows_where(
        parsed,
        F.col("reject_reason").isNotNull(),
        [F.col(c).alias(c) for c in ("topic", "partition", "offset", "timestamp", "key", "value", "reject_reason")],
    )


def decode(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)`` from topic records."""
    parsed = parse_records(records)
    return decoded_events(parsed), rejected_records(parsed)


# ------------------------------------------------------------------ sources

def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              starting_offsets: str = "earliest") -> DataFrame:
    """Unbounded stream of a Kafka topic (needs the Kafka connector on the classpath)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
        .load()
        .select(*[f.name for f in MESSAGE_SCHEMA.fields])
    )


def record_files_stream(spark: SparkSession, directory: str, file_glob: str = "*",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of captured topic records stored as Parquet files."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


# -------------------------------------------------------------------- sinks

def _to_broker(outbox: DataFrame, topic: str, bootstrap_servers: str, resumed: bool) -> None:
    """Send the outbox; when an earlier run may have sent some of it, look at what arrived since then."""
    if resumed:
        since = outbox.agg((F.unix_millis(F.min("claimed_at"))).cast("string")).first()[0]
        if since is None:
            return
        reader = outbox.sparkSession.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        reader = reader.option("subscribe", topic).option("startingTimestamp", since).option("startingOffsetsByTimestampStrategy", "latest")
        arrived = reader.load().select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        outbox = outbox.join(arrived, ["key", "value"], "left_anti")
    (
        outbox.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("topic", topic)
        .save()
    )


def _to_files(outbox: DataFrame, topic: str, topic_dir: str, partitions: int, record_dir: str, step: int) -> None:
    """Write the outbox as one run of record files; a run with this number is written once.

    Each file of the outbox holds messages of one partition. So an offset is the place of a
    message in its file plus the rows of the files before, and no message is moved or sorted.
    """
    spark = outbox.sparkSession
    ends = SplitTable(spark, f"{record_dir}/ends", "partition INT, next BIGINT", ["partition"], parts=1)
    if ends.step >= step or outbox.isEmpty():
        return
    partition = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition")
    placed = outbox.select("key", "value", partition, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = placed.groupBy("partition", "file").agg((F.max("place") + 1).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("partition").orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("before", F.coalesce(before, F.lit(0))).join(ends.read(), "partition", "left")
    files = files.select("partition", "file", (F.col("before") + F.coalesce("next", F.lit(0))).alias("first"))
    records = placed.join(F.broadcast(files), ["partition", "file"]).select(
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("first") + F.col("place")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.encode("key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
    )
    path = store.publish(records, topic_dir, options={"compression": "zstd"}, name=f"{step:012d}")
    sent = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    reached = sent.select("partition", (F.col("offset") + 1).alias("next")).unionByName(ends.read())
    ends.replace(step, reached.groupBy("partition").agg(F.max("next").alias("next")))


def publish_messages(
    messages: DataFrame,
    topic: str,
    bootstrap_servers: str | None = None,
    topic_dir: str | None = None,
    partitions: int = 8,
    record_dir: str | None = None,
) -> DataFrame:
    """Send ``trip_id, event_type, key, value`` messages that were not sent before; return them.

    ``record_dir`` keeps the keys that were sent, split by hash, so a run reads only the parts
    that its messages fall into and never the topic. New messages are first put down in an
    outbox, then sent, then recorded. A run that finds an outbox without a record first finishes
    what the interrupted run began, so a crash at any point sends nothing twice.

    With ``bootstrap_servers`` the batch goes to Kafka with ``acks=all`` and an idempotent
    producer; Kafka's key hashing puts all events of a trip in one partition. Without a broker,
    records go to Parquet files below ``topic_dir``, with a partition from a hash of the key and
    offsets that continue those already there; ``record_dir`` then lies beside it by default.
    """
    if bootstrap_servers is None and topic_dir is None:
        raise ValueError("either bootstrap_servers or topic_dir is needed")
    if record_dir is None:
        if topic_dir is None:
            raise ValueError("record_dir is needed with a broker")
        record_dir = f"{topic_dir.rstrip('/')}.sent"
    spark = messages.sparkSession
    sent = SplitTable(spark, f"{record_dir}/keys", "key STRING, event_type STRING", ["key"], parts=64)
    columns = "trip_id BIGINT, event_type STRING, key STRING, value STRING"
    outbox = SplitTable(spark, f"{record_dir}/outbox", f"{columns}, claimed_at TIMESTAMP", ["key"], parts=8 * partitions)

    def send(resumed: bool) -> None:
        if bootstrap_servers is not None:
            _to_broker(outbox.read(), topic, bootstrap_servers, resumed)
        else:
            _to_files(outbox.read(), topic, topic_dir, partitions, record_dir, outbox.step)
        sent.append(outbox.step, outbox.read().select("key", "event_type"))

    if outbox.step > sent.step:
        send(resumed=True)
    known = sent.read(sent.touched(messages))
    fresh = messages if known.isEmpty() else messages.join(known, ["key", "event_type"], "left_anti")
    fresh = fresh.select("trip_id", "event_type", "key", "value")
    outbox.replace(sent.step + 1, fresh.withColumn("claimed_at", F.current_timestamp()))
    fresh = outbox.read().drop("claimed_at")
    if fresh.isEmpty():
        sent.append(outbox.step, fresh.select("key", "event_type"))
    else:
        send(resumed=False)
    return fresh
