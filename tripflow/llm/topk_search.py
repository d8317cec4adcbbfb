"""Exact top-k search by inner product, with MaxScore pruning.

Vectors are bags of signed terms: component ``j`` above zero is a posting of term
``(j, +)``, below zero one of ``(j, -)``. A query gains from half of these terms and
loses from the other half. Once ``k`` rows are found, the terms whose summed upper
bounds stay below the k-th score cannot lift a row into the result by themselves:
only the other, essential, postings are traversed, and the rest are probed for rows
that are still competitive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSTING_BLOCK = 4096


def _dense(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows of a matrix; missing trailing components are 0."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(column: pa.ChunkedArray) -> int:
    column = column.combine_chunks()
    return int(np.diff(column.offsets.to_numpy()).max(initial=0))


class Postings:
    """One block of rows: per signed term the rows that hold it, their weights and the largest."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray) -> None:
        self.ids, self.weights = ids, weights
        signed = np.concatenate([weights, -weights], axis=1)
        self.bound = np.maximum(signed, 0).max(axis=0, initial=0)
        self.rows = [np.flatnonzero(column > 0) for column in signed.T]
        self.weight = [signed[rows, term] for term, rows in enumerate(self.rows)]

    def competitive(self, query: np.ndarray, floor: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Every row that scores ``floor`` or more (all rows for None), with its exact score."""
        if floor is None:
            return self.ids, self.weights @ query
        gain = np.concatenate([query, -query])
        terms = np.flatnonzero((gain > 0) & (self.bound > 0))
        bound = gain[terms] * self.bound[terms]
        order = np.argsort(bound, kind="stable")
        terms, reach = terms[order], np.cumsum(bound[order])
        optional = int(np.searchsorted(reach, floor, "left"))
        score = np.zeros(len(self.ids), np.int64)
        for term in terms[optional:]:
            score[self.rows[term]] += gain[term] * self.weight[term]
        rest = reach[optional - 1] if optional else 0
        rows = np.flatnonzero(score + rest >= floor)
        score = score[rows] + np.minimum(self.weights[rows] * query, 0).sum(axis=1)
        for at in range(optional - 1, -1, -1):
            keep = score + reach[at] >= floor
            rows, score = rows[keep], score[keep]
            component, sign = terms[at] % len(query), 1 if terms[at] < len(query) else -1
            score = score + gain[terms[at]] * np.maximum(sign * self.weights[rows, component], 0)
        keep = score >= floor
        return self.ids[rows[keep]], score[keep]


def search_shard(
    ids: np.ndarray, weights: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its ``k`` best rows of one shard, itself left out; ties go to the smaller id."""
    blocks = [
        Postings(ids[at : at + POSTING_BLOCK], weights[at : at + POSTING_BLOCK])
        for at in range(0, len(ids), POSTING_BLOCK)
    ]
    for query_id, query in zip(query_ids, queries, strict=True):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for block in blocks:
            found, score = block.competitive(query, int(best[-1]) if len(best) == k else None)
            other = found != query_id
            best_ids = np.concatenate([best_ids, found[other]])
            best = np.concatenate([best, score[other]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        yield query_id, best_ids, best


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    rows_per_shard: int = 16_384,
    queries_per_block: int = 2_048,
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, exactly.

    Both inputs have ``id`` (bigint) and ``vector`` (array<bigint>); rows with a null
    in either take no part, and a shorter vector counts as padded with zeros. A
    candidate with the query's own id is left out. Returns ``query_id, rank, id,
    score``; ties go to the smaller id, and repeated rows count each on its own. Empty
    inputs give an empty result.

    Candidates are dealt into shards and queries into blocks of bounded size; each
    pair of a shard and a block is one task's work, and only ``k`` rows per query
    leave it.
    """
    queries, candidates = (
        df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(~F.exists("vector", F.isnull))
        for df in (queries, candidates)
    )
    shards = max(1, -(-candidates.count() // rows_per_shard))
    blocks = max(1, -(-queries.count() // queries_per_block))
    left = candidates.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    left = left.withColumn("block", _each(blocks))
    right = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    right = right.withColumn("shard", _each(shards))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(wanted):
            rows = rows.sort_by("id")
            width = max(_width(rows["vector"]), _width(wanted["vector"]))
            found = list(
                search_shard(
                    rows["id"].to_numpy(), _dense(rows["vector"], width),
                    wanted["id"].to_numpy(), _dense(wanted["vector"], width), k,
                )
            )
        none = np.zeros(0, np.int64)
        return pa.table({
            "query_id": np.concatenate([none, *(np.full(len(ids), query) for query, ids, _ in found)]),
            "id": np.concatenate([none, *(ids for _, ids, _ in found)]),
            "score": np.concatenate([none, *(score for _, _, score in found)]),
        })

    partial = (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    merged = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "id", "score")
