"""Running totals and running maxima over a sorted table, without one-task windows.

A SQL window ``SUM(x) OVER (PARTITION BY g ORDER BY o)`` puts every row of a
group in one task, and with no ``PARTITION BY`` the whole table in one task.
With few groups (vendors, zones) or a hot group that holds a third of all rows,
that task is the job. ``ordered_scan`` computes the same prefix in parallel:

1. range-partition the rows by ``(group, order)`` with sampled boundaries, so
   every task gets a balanced, contiguous slice of the global order (a hot
   group spans many tasks);
2. scan each slice in Arrow batches (``mapInPandas``), carrying the running
   value across batches, and tag rows with their slice number;
3. materialise that result (a reliable checkpoint pins the slice numbers);
4. total each (slice, group) - at most slices + groups rows - and take the
   exclusive prefix of those totals per group across slices;
5. join the slice offsets back and combine them with the in-slice prefix.

Only the tiny table of step 4 is windowed, and it is joined back through a
staged file, so the planner broadcasts it only when its real size is small.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import checkpointed, stage_table

SLICE = "_slice"

# Tasks receive the scan code itself, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _same_key(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Row-wise equality of two key frames, with NULL equal to NULL."""
    eq = np.ones(len(a), dtype=bool)
    for col in a.columns:
        x, y = a[col].to_numpy(), b[col].to_numpy()
        both_null = pd.isna(a[col]).to_numpy() & pd.isna(b[col]).to_numpy()
        with np.errstate(invalid="ignore"):
            eq &= (x == y) | both_null
    return eq


def _scan_batches(
    batches: Iterator[pd.DataFrame],
    group_names: list[str],
    value_col: str,
    op: str,
    out_col: str,
    inclusive: bool,
    integral: bool,
) -> Iterator[pd.DataFrame]:
    slice_id = TaskContext.get().partitionId()
    carry_key: pd.DataFrame | None = None
    carry_val = None
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.reset_index(drop=True)
        values = pdf[value_col].astype("float64") if op == "max" else pdf[value_col]
        if group_names:
            keys = pdf[group_names]
            starts = np.ones(len(pdf), dtype=bool)
            starts[1:] = ~_same_key(keys.iloc[1:].reset_index(drop=True), keys.iloc[:-1].reset_index(drop=True))
            segment = np.cumsum(starts) - 1
        else:
            segment = np.zeros(len(pdf), dtype=np.int64)
        grouped = values.groupby(segment, sort=False)
        running = grouped.cumsum() if op == "sum" else grouped.cummax()
        continues = carry_key is not None and (
            not group_names or bool(_same_key(pdf[group_names].iloc[:1], carry_key)[0])
        )
        first = segment == 0
        if continues:
            if op == "sum":
                running = running.where(~first, running + carry_val)
            else:
                running = running.where(~first, np.maximum(running, carry_val))
        if inclusive:
            out = running
        else:
            prev = running.groupby(segment, sort=False).shift(1)
            if continues:
                first_row = np.flatnonzero(first)[0]
                prev.iloc[first_row] = carry_val
            out = prev.fillna(0) if op == "sum" else prev
        carry_key = pdf[group_names].iloc[-1:].reset_index(drop=True) if group_names else pd.DataFrame()
        carry_val = running.iloc[-1]
        pdf[SLICE] = np.int32(slice_id)
        pdf[out_col] = out.to_numpy().astype("int64") if integral else out.to_numpy()
        yield pdf


def ordered_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value_col: str,
    out_col: str,
    op: str = "sum",
    inclusive: bool = True,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the running ``op`` (``sum`` or ``max``) of ``value_col``
    within each group of ``group_cols``, following ``order``.

    ``order`` must make rows unique within a group, or tied rows get an
    arbitrary but consistent order. ``value_col`` must not be NULL. An
    exclusive sum starts at 0; an exclusive max is NULL for a group's first row.
    The output type is BIGINT for sums of integers and DOUBLE otherwise.
    """
    if op not in ("sum", "max"):
        raise ValueError("op must be 'sum' or 'max'")
    spark = df.sparkSession
    group_names = list(group_cols)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value_type = df.schema[value_col].dataType
    integral = isinstance(value_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    out_type: T.DataType = T.LongType() if (op == "sum" and integral) else T.DoubleType()
    source = df.withColumn("_v", F.col(value_col).cast(out_type))
    sort_key = [F.col(g).asc_nulls_first() for g in group_names] + list(order)
    ranged = source.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
    schema = T.StructType(
        [*source.schema.fields, T.StructField(SLICE, T.IntegerType()), T.StructField(out_col, out_type)]
    )

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _scan_batches(batches, group_names, "_v", op, out_col, inclusive, op == "sum" and integral)

    local = checkpointed(ranged.mapInPandas(scan, schema))

    combine = F.sum if op == "sum" else F.max
    totals = local.groupBy(SLICE, *group_names).agg(combine("_v").alias("_total"))
    before = Window.partitionBy(*group_names).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage_table(
        totals.select(SLICE, *group_names, combine("_total").over(before).alias("_offset")),
        "scan-offsets",
    )
    cond = [local[SLICE] == offsets[SLICE]] + [local[g].eqNullSafe(offsets[g]) for g in group_names]
    joined = local.join(offsets, reduce(lambda a, b: a & b, cond), "left")
    if op == "sum":
        value = F.coalesce(offsets["_offset"], F.lit(0)) + local[out_col]
    else:
        value = F.greatest(offsets["_offset"], local[out_col])
    keep = [local[c] for c in df.columns]
    return joined.select(*keep, value.cast(out_type).alias(out_col))
