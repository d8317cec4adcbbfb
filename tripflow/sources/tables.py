"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A pattern for a file stream over table ``name``.

    A file stream takes a folder or a pattern, but no single file. The pattern matches
    the table whether it is one file or a folder of part files.
    """
    return f"{table_path(base_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))
