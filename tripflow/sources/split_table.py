"""Keyed tables that a stream keeps current, split by key hash.

A table is a folder. Its rows are dealt into a fixed number of parts by a hash of the key. A
step writes new files for the parts it touches and leaves the files of all others as they are.
Then it commits a small list that says which files make up each part. Readers see the table as
of the last commit. A step that ran before changes nothing, so a micro-batch may be repeated.

Commits are numbered without gaps. The last one is found by probing for numbers, in a time that
grows with their logarithm; no folder of old runs is listed. Old files stay until a retention
policy prunes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART, FOLDER = "_part", "_folder"
MAX_APPENDS = 32
"""A part that consists of more appended pieces than this is written anew as one."""


class SplitTable:
    """One table with a single writer. ``schema`` is a DDL string, ``keys`` are columns of it."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], parts: int = 16) -> None:
        self.spark, self.root, self.schema, self.parts = spark, root.rstrip("/"), schema, parts
        self.part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
        self._number, self._commit = -1, {"step": -1, "parts": {}}

    # ------------------------------------------------------------- commits

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _committed(self, number: int) -> bool:
        fs, path = self._path(f"commits/{number}.json")
        return fs.exists(path)

    def _latest(self) -> dict:
        """The last commit; the search starts at the last one that this object knows."""
        low, ahead = self._number, 1
        while self._committed(low + ahead):
            low, ahead = low + ahead, ahead * 2
        high = low + ahead
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._committed(middle) else (low, middle)
        if low > self._number:
            fs, path = self._path(f"commits/{low}.json")
            stream = fs.open(path)
            self._commit = json.loads(bytes(stream.readAllBytes()))
            stream.close()
            self._number = low
        return self._commit

    def _publish(self, step: int, parts: dict[str, list[str]]) -> None:
        fs, draft = self._path(f"drafts/{uuid.uuid4().hex}.json")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps({"step": step, "parts": parts}).encode()))
        stream.close()
        _, path = self._path(f"commits/{self._number + 1}.json")
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"another writer changed the table at {self.root}")

    @property
    def step(self) -> int:
        """The last step that was applied, or -1."""
        return self._latest()["step"]

    # -------------------------------------------------------------- reading

    def _load(self, parts: list[int] | None = None) -> DataFrame:
        current = self._latest()["parts"]
        wanted = current if parts is None else [str(part) for part in parts]
        paths = [f"{self.root}/{path}" for part in wanted for path in current.get(part, [])]
        if not paths:
            return self.spark.createDataFrame([], f"{self.schema}, {PART} INT")
        reader = self.spark.read.schema(f"{self.schema}, {PART} INT").option("basePath", f"{self.root}/data")
        return reader.parquet(*paths).drop(FOLDER)

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The whole table, or some of its parts."""
        return self._load(parts).drop(PART)

    def lookup(self, **key: object) -> DataFrame:
        """The rows with these key values (all columns of the key, in its order); only their part is read."""
        types = self.spark.createDataFrame([], self.schema).schema
        values = {name: F.lit(value).cast(types[name].dataType) for name, value in key.items()}
        part = F.pmod(F.xxhash64(*values.values()), F.lit(self.parts)).cast("int")
        rows = self._load().where(F.col(PART) == part)
        for name, value in values.items():
            rows = rows.where(F.col(name).eqNullSafe(value))
        return rows.drop(PART)

    # -------------------------------------------------------------- writing

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder; return the path of each part that has rows."""
        folder = f"data/{FOLDER}={self._number + 1}-{uuid.uuid4().hex[:8]}"
        dealt = rows.withColumn(PART, self.part).repartition(PART)
        dealt.write.option("compression", "zstd").partitionBy(PART).parquet(f"{self.root}/{folder}")
        fs, path = self._path(folder)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return {name.split("=")[1]: f"{folder}/{name}" for name in names if name.startswith(f"{PART}=")}

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` fall into."""
        return [row[0] for row in rows.select(self.part.alias(PART)).distinct().collect()]

    def merge(self, step: int, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the parts that ``changes`` touch by ``combine(their rows, changes)``.

        ``changes`` holds the key columns and is read twice. Parts without changes keep their files.
        """
        if self.step >= step:
            return
        touched = self.touched(changes)
        written = self._write(combine(self.read(touched), changes)) if touched else {}
        fresh = {str(part): [written[str(part)]] if str(part) in written else [] for part in touched}
        self._publish(step, {**self._commit["parts"], **fresh})

    def replace(self, step: int, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of the table."""
        if self.step < step:
            self._publish(step, {part: [path] for part, path in self._write(rows).items()})

    def append(self, step: int, rows: DataFrame) -> None:
        """Add ``rows``; earlier files stay, until a part has many of them."""
        if self.step >= step:
            return
        parts = dict(self._commit["parts"])
        for part, path in self._write(rows).items():
            parts[part] = [*parts.get(part, []), path]
        long = [part for part, paths in parts.items() if len(paths) > MAX_APPENDS]
        if long:
            pieces = [f"{self.root}/{path}" for part in long for path in parts[part]]
            whole = self._write(self.spark.read.schema(self.schema).parquet(*pieces))
            parts.update({part: [path] for part, path in whole.items()})
        self._publish(step, parts)
