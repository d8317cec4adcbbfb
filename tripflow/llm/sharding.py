"""Deal documents into shards of limited size by extendible hashing.

A directory is indexed by the leading bits of each document's hash. Only buckets over
the byte limit are split, each on its next bit, so small shards stay whole while a
crowded part of the hash space goes deeper. Adding documents later splits the shards
that overflow and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import stage_table

KEY_BITS = 60
ID_BITS = 40
"""Leading key bits that come from the id; the rest tell rows with the same id apart."""
LEVEL_BITS = 14


def _leading(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def _leaf_depths(sizes: DataFrame, start: int, end: int, max_bytes: int) -> DataFrame:
    """For each cell of ``end`` leading bits the shallowest bucket around it that fits.

    ``depth`` is null where even the cell itself is too large.
    """
    cells = sizes.groupBy(_leading(F.col("key"), F.lit(KEY_BITS - end)).alias("cell")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs")
    )
    cells = stage_table(cells, "shard-cells")
    around = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(end)))).withColumn(
        "prefix", _leading(F.col("cell"), F.lit(end) - F.col("depth"))
    )
    fits = (F.sum("n_bytes") <= max_bytes) | (F.sum("n_docs") == 1) | (F.col("depth") == KEY_BITS)
    buckets = around.groupBy("depth", "prefix").agg(fits.alias("fits")).where("fits")
    depths = around.join(buckets, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    return stage_table(cells.select("cell").join(depths, "cell", "left"), "shard-depths")


def shard_documents(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Assign every document to a shard whose texts hold at most ``max_bytes``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as 0 bytes. A document that is larger than the limit gets a shard of its own.
    Repeated rows and rows without an id are told apart and split like any others.

    Returns ``doc_id, n_bytes, depth, shard``: ``shard`` is the bucket's ``depth``
    leading hash bits as text, empty if everything fits one shard.
    """
    low = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << (KEY_BITS - ID_BITS)))
    high = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))
    rest = docs.select(
        "doc_id",
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        (high * (1 << (KEY_BITS - ID_BITS)) + low).alias("key"),
    )
    rest = stage_table(rest, "shard-keys")
    start, placed = 0, None
    while True:
        end = min(start + LEVEL_BITS, KEY_BITS)
        depths = _leaf_depths(rest, start, end, max_bytes)
        rows = rest.withColumn("cell", _leading(F.col("key"), F.lit(KEY_BITS - end))).join(depths, "cell")
        bits = F.lpad(F.bin(_leading(F.col("key"), KEY_BITS - F.col("depth"))), F.col("depth"), F.lit("0"))
        found = rows.where("depth IS NOT NULL").select("doc_id", "n_bytes", "depth", bits.alias("shard"))
        placed = found if placed is None else placed.unionByName(found)
        if depths.where("depth IS NULL").isEmpty():
            return placed
        rest = stage_table(rows.where("depth IS NULL").select("doc_id", "n_bytes", "key"), "shard-keys")
        start = end
