"""Headerless positional CSV ("ledger") lines.

A ledger line is split on every comma, nothing quoted or trimmed, and fields are
numbered from 1. Reading raw text (not the CSV reader) keeps "missing field"
apart from "empty field", which the grouping rules need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.parsing import integer_or_null


def read_ledger_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headerless text files as ``src_file, line`` (one row per line)."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("src_file"), F.col("value").alias("line")
    )


def fields(line: str = "line") -> Column:
    """All comma-separated pieces of the line, empty ones kept."""
    return F.split(F.col(line), ",", -1)


def field(n: int, line: str = "line") -> Column:
    """Field ``n`` (1-based); NULL when the line has fewer fields."""
    if n < 1:
        raise ValueError("fields are numbered from 1")
    return F.get(fields(line), n - 1)


def is_short(key_field: int, value_field: int, line: str = "line") -> Column:
    """True when the line lacks the key or the value field (empty lines too)."""
    return F.size(fields(line)) < max(key_field, value_field)


def key_value_pairs(lines: DataFrame, key_field: int = 3, value_field: int = 2) -> DataFrame:
    """``group, value`` as BIGINT from each line that has both fields.

    Short lines are skipped. A key or value that is not base-10 integer text
    (optional sign and leading zeros, no white space) fitting a BIGINT fails the
    whole job with an error naming the line.
    """
    key = integer_or_null(field(key_field))
    value = integer_or_null(field(value_field))
    bad = F.concat(F.lit("ledger line is not integer in the key or value field: "), F.col("line"))
    return lines.where(~is_short(key_field, value_field)).select(
        F.when(key.isNotNull(), key).otherwise(F.raise_error(bad)).alias("group"),
        F.when(value.isNotNull(), value).otherwise(F.raise_error(bad)).alias("value"),
    )


def account_entries(lines: DataFrame) -> DataFrame:
    """``account, currency, record, amount`` from fields 3, 4, 1 and 2 of each line with 3 fields or more.

    ``currency`` is the text as it stands, NULL if the line has no field 4. The other three must be
    integer text as in ``key_value_pairs``; otherwise the whole job fails.
    """
    bad = F.concat(F.lit("ledger line is not integer in field 1, 2 or 3: "), F.col("line"))
    record, amount, account = (F.coalesce(integer_or_null(field(n)), F.raise_error(bad).cast("bigint")) for n in (1, 2, 3))
    return lines.where(~is_short(3, 2)).select(
        account.alias("account"), field(4).alias("currency"), record.alias("record"), amount.alias("amount")
    )
