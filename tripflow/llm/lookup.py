"""Keep the rows of a large table whose key may be in a smaller one, before any shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import stage_table

FILTER_BITS = 1 << 23
"""Size of the bit table, 1 MB; when a longer key list fills it, more rows pass, none is lost."""


def maybe_in(wanted: DataFrame, key: str) -> Column:
    """A condition on column ``key`` (bigint): true for every key of ``wanted`` and few others.

    Shuffling a join then moves little more than the rows that match. The join itself is
    still needed.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    words = wanted.select(bit.alias("bit")).groupBy((F.col("bit") / 64).cast("int").alias("word"))
    words = words.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits"))
    found = words.toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["word"]] = found["bits"]

    @F.pandas_udf("boolean")
    def present(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy()
        return pd.Series((table[at // 64] >> (at % 64) & 1).astype(bool))

    return present(bit)


def without(rows: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """``rows`` less those whose ``key`` (bigint) is in ``removed``.

    Only rows that may have to go are shuffled; rows without a key stay.
    """
    removed = stage_table(removed.select(key).distinct(), "removed-keys")
    marked = rows.withColumn("__maybe", maybe_in(removed, key))
    doubtful = marked.where("__maybe").join(removed, key, "left_anti")
    return doubtful.unionByName(marked.where("NOT __maybe")).select(*rows.columns)
