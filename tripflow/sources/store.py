"""Versioned datasets: publish a new result without deleting the old one.

A dataset is a folder. Each run writes its rows to ``<root>/run=<id>/`` and only
then drops an empty marker ``<root>/_committed/<id>``. Readers take the newest
committed run (``read_current``) or every committed run (``read_all`` for
append-only tables). A run that fails before its marker is invisible, so a
failed job "writes nothing", and nothing is ever removed or overwritten: old
runs stay until an operator's retention policy prunes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.session import run_id, work_root

_MARKERS = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def default_root(spark: SparkSession, dataset: str) -> str:
    """Where a job keeps ``dataset`` when the caller names no location."""
    return f"{work_root(spark)}/store/{dataset}"


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    fs, jpath = _fs(spark, f"{root.rstrip('/')}/{_MARKERS}")
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def _commit(spark: SparkSession, root: str, rid: str) -> None:
    fs, jpath = _fs(spark, f"{root.rstrip('/')}/{_MARKERS}/{rid}")
    fs.create(jpath, False).close()


def _write(df: DataFrame, path: str, fmt: str, options: dict[str, str] | None,
           partition_by: list[str] | None = None) -> None:
    writer = df.write.format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def publish(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    name: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new committed run of the dataset at ``root``; return its path.

    ``partition_by`` splits the run into ``column=value`` folders in the same
    single write, so one pass over ``df`` can fill several outputs.

    ``name`` fixes the run name (for example a zero-padded micro-batch number)
    so that a replay of an already committed run writes nothing; a replay of a
    run that failed before its commit writes a fresh folder. By default a fresh
    sortable id is used.
    """
    spark = df.sparkSession
    if name is not None:
        done = [r for r in committed_runs(spark, root) if r.split(".")[0] == name]
        if done:
            return f"{root.rstrip('/')}/run={done[-1]}"
        rid = f"{name}.{uuid.uuid4().hex[:8]}"
    else:
        rid = run_id()
    path = f"{root.rstrip('/')}/run={rid}"
    _write(df, path, fmt, options, partition_by)
    _commit(spark, root, rid)
    return path


def publish_parts(spark: SparkSession, root: str, parts: dict[str, DataFrame]) -> str:
    """Commit several Parquet tables as one run: all of them become visible or none."""
    rid = run_id()
    path = f"{root.rstrip('/')}/run={rid}"
    for part, df in parts.items():
        _write(df, f"{path}/{part}", "parquet", None)
    _commit(spark, root, rid)
    return path


def current_path(spark: SparkSession, root: str) -> str | None:
    runs = committed_runs(spark, root)
    return f"{root.rstrip('/')}/run={runs[-1]}" if runs else None


def read_current(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
) -> DataFrame | None:
    """The newest committed run, or None when nothing was published yet."""
    path = current_path(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_all(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
) -> DataFrame | None:
    """Every committed run together: the content of an append-only table."""
    runs = committed_runs(spark, root)
    if not runs:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load([f"{root.rstrip('/')}/run={r}" for r in runs])
