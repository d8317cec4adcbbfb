"""Keyed aggregation of ledger lines: count, sum, min and max per integer key.

``groupBy(group).agg(...)`` is a hash aggregate with a partial (map-side) step,
so a key holding a third of all lines costs one running value per task, not a
third of the data in one task. Input splitting and spilling are Spark's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parsing import is_integer_text
from tripflow.sources.ledger import field, is_short

FUNCTIONS = ("count", "sum", "min", "max")


def aggregate_expr(fn: str, value: str = "value") -> Column:
    """The aggregate for one function name; unknown names raise ValueError.

    ``count`` counts the value column, never ``*``, so the value's integer check
    is still evaluated on every line.
    """
    if fn == "count":
        return F.count(value)
    if fn == "sum":
        return F.sum(value)
    if fn == "min":
        return F.min(value)
    if fn == "max":
        return F.max(value)
    raise ValueError(f"unknown aggregate {fn!r}; expected one of {FUNCTIONS}")


def group_aggregate(pairs: DataFrame, fn: str) -> DataFrame:
    """``group, value`` with ``value`` = fn over the pairs of each group."""
    expr = aggregate_expr(fn)
    return pairs.groupBy("group").agg(expr.cast("bigint").alias("value"))


def group_stats(pairs: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum per group in one aggregation."""
    return pairs.groupBy("group").agg(
        F.count("value").alias("n_lines"),
        F.sum("value").alias("total"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def key_histogram(pairs: DataFrame) -> DataFrame:
    """How many keys have 1 line, 2 to 9, 10 to 99 and so on: ``lines_from, lines_to, keys``."""
    lines = group_aggregate(pairs, "count")
    digits = F.char_length(F.col("value").cast("string"))
    power = F.when(F.col("value") > 1, digits).otherwise(0).alias("power")
    counted = lines.groupBy(power).agg(F.count(F.lit(1)).alias("keys"))
    low, high = F.pow(F.lit(10.0), F.col("power") - 1), F.pow(F.lit(10.0), F.col("power")) - 1
    return counted.select(
        F.when(F.col("power") < 2, F.col("power") + 1).otherwise(low).cast("bigint").alias("lines_from"),
        F.greatest(high, F.lit(1)).cast("bigint").alias("lines_to"),
        "keys",
    )


def merge_stats(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch's per-group stats into stored ones.

    Keys on one side pass through; otherwise counts and sums add, and the
    minimum and maximum combine. Equal to ``group_stats`` over both inputs.
    """
    cols = ["group", "n_lines", "total", "lowest", "highest"]
    return (
        stored.select(*cols)
        .unionByName(batch.select(*cols))
        .groupBy("group")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("total").alias("total"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def line_audit(lines: DataFrame, key_field: int = 3, value_field: int = 2) -> DataFrame:
    """Per source file: all lines, short ones, ones that would fail the job, and used ones."""
    short = is_short(key_field, value_field)
    good = is_integer_text(field(key_field)) & is_integer_text(field(value_field))
    audit = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(short).alias("short_lines"),
        F.count_if(~short & ~good).alias("bad_lines"),
    )
    return audit.withColumn(
        "used_lines", F.col("lines") - F.col("short_lines") - F.col("bad_lines")
    )
