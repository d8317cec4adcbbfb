"""Links between texts: exact Jaccard checks and groups of linked items."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text_arrays import shingle_sets
from tripflow.session import stage_table


def similar(a: str, b: str, percent: int, size: int = 5) -> Column:
    """Whether the word-shingle sets of two text columns have a Jaccard similarity of ``percent``."""

    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(left), 64):
            rows = [shingle_sets(pa.array(x[at : at + 64], pa.string()), size) for x in (left, right)]
            for x, y in zip(*rows, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                found.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    return check(a, b)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), equal for connected nodes.

    Each round moves every node to its smallest neighbour and keeps the links that remain
    between different nodes. Node ids should be hashes: long chains of rising ids would
    take a round per step. Links with a null end are ignored.
    """
    spark = links.sparkSession
    links = stage_table(links.where("a != b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("low"))
        moved = stage_table(moved, "moved-nodes")
        if labels is None:
            labels = moved.withColumnRenamed("low", "component")
        else:
            step = moved.withColumnRenamed("node", "component")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("low", "component").alias("component"))
            labels = stage_table(labels, "components")
        ends = (moved.select(F.col("node").alias(c), F.col("low").alias(f"{c}_low")) for c in ("a", "b"))
        for end in ends:
            links = links.join(end, end.columns[0])
        links = links.where("a_low != b_low").select(F.col("a_low").alias("a"), F.col("b_low").alias("b"))
        links = stage_table(links.distinct(), "links")
    return labels if labels is not None else spark.createDataFrame([], "node long, component long")
