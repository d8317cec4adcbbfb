"""Text quality classifier: a linear model over n-gram indicators scaled by naive Bayes.

Each document is a set of indicators: its words, its pairs of neighbouring word shapes,
and how often each shape and a repeated word occur (in bands of powers of two). Every
indicator is scaled by the log ratio of its smoothed counts in the two classes, and a
linear hinge-loss model on top is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text_arrays import Words, mix, runs, utf8, words
from tripflow.session import stage_table

FEATURES = 1 << 18
_CLASS = np.full(256, 5, np.uint64)
_CLASS[97:123] = 1
_CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[33, 39, 44, 46, 58, 59, 63]] = 4
_SHAPES = 6**3


def _shapes(data: np.ndarray, w: Words) -> np.ndarray:
    """Classes (letter, capital, digit, stop, sign) of each word's first, second last and last byte."""
    first, last = _CLASS[data[w.start]], _CLASS[data[w.end - 1]]
    return (first * 6 + _CLASS[data[np.maximum(w.end - 2, w.start)]]) * 6 + last


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct indicators of each text, text by text, and where each text's begin."""
    data, offsets = utf8(texts)
    w = words(data, offsets)
    n = w.counts()
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), n)
    shape = _shapes(data, w)
    pair = np.ones(len(doc), bool)
    pair[w.first[:-1][n > 0]] = False
    before = np.concatenate([shape[:1], shape[:-1]])

    seen = np.unique(doc << np.uint64(40) | w.code >> np.uint64(24))
    distinct = np.bincount((seen >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    tally = np.bincount((doc * np.uint64(_SHAPES) + shape).astype(np.int64), minlength=len(texts) * _SHAPES)
    tally = np.column_stack([tally.reshape(len(texts), _SHAPES), n - distinct])
    at, kind = np.nonzero(tally)
    band = np.floor(np.log2(tally[at, kind] / n[at])).astype(np.int64)

    code = np.concatenate([
        seen & np.uint64((1 << 40) - 1),
        mix(before[pair] * np.uint64(_SHAPES) + shape[pair] + np.uint64(1 << 50)),
        mix((kind * 64 - band).astype(np.uint64) + np.uint64(1 << 51)),
    ]) % np.uint64(FEATURES)
    owner = np.concatenate([seen >> np.uint64(40), doc[pair], at.astype(np.uint64)])
    rows = np.unique(owner << np.uint64(18) | code)
    first = np.searchsorted(rows >> np.uint64(18), np.arange(len(texts) + 1, dtype=np.uint64))
    return (rows & np.uint64(FEATURES - 1)).astype(np.int32), first


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def document_indicators(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the indicators of the whole text; none for a null or empty text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                codes, first = indicators(run["text"])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(codes))
                yield pa.RecordBatch.from_arrays([run["doc_id"], lists], names=["doc_id", "features"])

    return _texts(docs).mapInArrow(found, "doc_id long, features array<int>")


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, epochs: int, c: float) -> np.ndarray:
    """Dual coordinate descent for a linear hinge loss; ``values`` scales each feature.

    Rows of the rarer class count more, so that both classes weigh the same. The last
    weight is the bias.
    """
    weights = np.zeros(len(values) + 1)
    y = np.where(labels > 0, 1.0, -1.0)
    share = np.array([max(1, (y < 0).sum()), max(1, (y > 0).sum())]) / len(y)
    most = c * 0.5 / np.where(y > 0, share[1], share[0])
    scaled = [values[row] for row in rows]
    norms = np.array([x @ x for x in scaled]) + 1.0
    alpha, rng = np.zeros(len(rows)), np.random.default_rng(5)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            slope = y[i] * (weights[rows[i]] @ scaled[i] + weights[-1]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), most[i])
            step = (new - alpha[i]) * y[i]
            if step:
                weights[rows[i]] += step * scaled[i]
                weights[-1] += step
                alpha[i] = new
    return weights


def score_quality(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int = 16_000, epochs: int = 6, c: float = 0.05
) -> DataFrame:
    """Score every document: ``doc_id, score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (1 good,
    0 poor), and rows with a null in either are left out. Other columns are ignored. The model
    is learnt from at most ``max_fit_rows`` labelled documents, half of each class, chosen by a
    hash of the id; repeated ids count once. A null or empty text is scored like a text without
    any indicator. Without labelled documents of both classes, every score is 0.5. Repeated rows
    are scored each on its own.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["doc_id"])
    half = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows // 2)
        for label in (0, 1)
    ]
    # The sample has max_fit_rows ids at most, so only the texts it names leave their task.
    sample = F.broadcast(stage_table(half[0].unionByName(half[1]), "labelled-sample"))
    marked = stage_table(document_indicators(docs.join(sample, "doc_id", "left_semi")).join(sample, "doc_id").dropDuplicates(["doc_id"]), "labelled-indicators")
    sizes = {row.label: row.n for row in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))

    counts = marked.select("label", F.explode("features").alias("feature")).groupBy("feature")
    counts = counts.agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("poor")).toPandas()
    ratio = np.zeros(FEATURES)
    good, poor = (counts["good"] + 1) / (sizes[1] + 2), (counts["poor"] + 1) / (sizes[0] + 2)
    ratio[counts["feature"]] = np.log(good / poor)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        weights = fit_hinge(list(group["features"]), ratio, group["label"].to_numpy(), epochs, c)
        return pd.DataFrame({"weights": [weights]})

    model = marked.withColumn("model", F.lit(1)).groupBy("model").applyInPandas(fit, "weights array<double>")
    weights = np.array(model.first().weights)
    direction, bias = weights[:-1] * ratio, weights[-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                codes, first = indicators(run["text"])
                found = direction[codes]
                margin = np.array([found[a:b].sum() for a, b in zip(first[:-1], first[1:], strict=True)]) + bias
                scores = 1 / (1 + np.exp(-np.clip(4 * margin, -30, 30)))
                yield pa.RecordBatch.from_arrays([run["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    scored = _texts(docs).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
