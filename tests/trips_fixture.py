"""A six-trip table with the cases the trip reports are sensitive to.

New Year trips that do and do not cross midnight, one day of month in two
months, zero totals and passengers, a zero-length trip and a NULL vendor. The
trips are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import TRIP_COLUMNS, TRIP_TYPES

# id, vendor, pickup, dropoff, passengers, distance, PU, DO, tip, total
SIX_TRIPS = [
    (0, 1, "2018-12-31 23:50:00", "2019-01-01 00:10:00", 2, 4.0, 10, 20, "2.00", "20.00"),
    (1, 1, "2018-12-31 23:05:00", "2018-12-31 23:15:00", 1, 1.0, 10, 30, "2.00", "10.00"),
    (2, 1, "2019-01-05 06:00:00", "2019-01-05 06:01:00", 0, 2.0, 10, 30, "1.00", "32.00"),
    (3, 2, "2019-01-05 17:59:59", "2019-01-05 18:01:00", 1, 2.0, 20, 10, "0.00", "0.00"),
    (4, 2, "2019-02-05 18:00:00", "2019-02-05 18:30:00", 4, 9.0, 20, 10, "10.00", "40.00"),
    (5, None, "2019-01-05 05:59:59", "2019-01-05 05:59:59", 1, 0.5, 30, 30, "0.00", "5.00"),
]


def _ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def trips_frame(spark: SparkSession, rows=None, repeat_first: int = 0) -> DataFrame:
    """Typed trips; ``repeat_first`` appends copies of the first rows (a reload)."""
    rows = list(rows or SIX_TRIPS)
    rows = rows + rows[:repeat_first]
    full = []
    for tid, vendor, pu_t, do_t, pax, dist, pu, do, tip, total in rows:
        values = {
            "trip_id": tid, "VendorID": vendor, "tpep_pickup_datetime": _ts(pu_t) if pu_t else None,
            "tpep_dropoff_datetime": _ts(do_t) if do_t else None, "passenger_count": pax,
            "trip_distance": dist, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": pu,
            "DOLocationID": do, "payment_type": 1, "fare_amount": 1.0, "extra": 0.0,
            "mta_tax": Decimal("0.50"), "tip_amount": Decimal(tip), "tolls_amount": Decimal("0.00"),
            "improvement_surcharge": Decimal("0.30"), "total_amount": Decimal(total),
        }
        full.append(tuple(values[c] for c in TRIP_COLUMNS))
    schema = ", ".join(f"`{c}` {TRIP_TYPES[c].simpleString()}" for c in TRIP_COLUMNS)
    return spark.createDataFrame(full, schema)
