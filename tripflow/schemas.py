"""Column names and types shared by loaders, reports and the event pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The 17 trip columns of a trip CSV export, in file order.
TRIP_CSV_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

INT_COLUMNS = [
    "VendorID",
    "passenger_count",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
]
DOUBLE_COLUMNS = ["trip_distance", "fare_amount", "extra"]
MONEY_COLUMNS = [
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]
TIMESTAMP_COLUMNS = [PICKUP, DROPOFF]
MONEY_TYPE = T.DecimalType(12, 2)

# Typed trip table: the CSV columns plus the load-time trip number.
TRIP_TYPES: dict[str, T.DataType] = {
    "trip_id": T.LongType(),
    **{c: T.IntegerType() for c in INT_COLUMNS},
    PICKUP: T.TimestampNTZType(),
    DROPOFF: T.TimestampNTZType(),
    "store_and_fwd_flag": T.StringType(),
    **{c: T.DoubleType() for c in DOUBLE_COLUMNS},
    **{c: MONEY_TYPE for c in MONEY_COLUMNS},
}
TRIP_COLUMNS = ["trip_id", *TRIP_CSV_COLUMNS]
# What a column holds that an append to the trips table leaves out; all others become NULL.
TRIP_DEFAULTS = dict.fromkeys(["passenger_count", *DOUBLE_COLUMNS, *MONEY_COLUMNS], 0)

# A start event carries these trip columns; an end event carries the rest.
START_COLUMNS = ["VendorID", PICKUP, "PULocationID"]
END_COLUMNS = [c for c in TRIP_CSV_COLUMNS if c not in START_COLUMNS]

EVENT_COLUMNS = ["trip_id", "event_type", "event_time", *TRIP_CSV_COLUMNS]

# Records of a message topic, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# JSON payload of one trip event: the union of start and end fields. Times stay
# text here so that a bad time can be told apart from an absent one.
EVENT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP, T.StringType()),
        T.StructField(DROPOFF, T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.BooleanType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("line", T.StringType())]
)
TRIP_FILE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
