"""ordered_scan equals a plain running total or maximum, for any slicing."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripflow.operators.ordered import ordered_scan


def _brute(rows, op, inclusive):
    df = pd.DataFrame(rows, columns=["g", "o", "v"]).sort_values(["g", "o"], na_position="first")
    out = {}
    for _, grp in df.groupby("g", dropna=False, sort=False):
        run = None
        for _, r in grp.iterrows():
            before = run
            run = r.v if run is None else (run + r.v if op == "sum" else max(run, r.v))
            value = run if inclusive else before
            if value is None and op == "sum":
                value = 0
            out[(None if pd.isna(r.g) else int(r.g), int(r.o))] = value
    return out


@pytest.mark.parametrize("op", ["sum", "max"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("slices", [1, 3, 8])
def test_matches_brute_force(spark, op, inclusive, slices):
    rnd = random.Random(7 + slices)
    # One hot group holding most rows, a NULL group and a few small ones.
    rows = [(0 if rnd.random() < 0.6 else rnd.choice([None, 1, 2, 3]), i, rnd.randint(-5, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g INT, o INT, v BIGINT")
    got = ordered_scan(df, ["g"], [F.col("o")], "v", "r", op=op, inclusive=inclusive, slices=slices)
    result = {(r.g, r.o): r.r for r in got.collect()}
    want = _brute(rows, op, inclusive)
    assert result.keys() == want.keys()
    for k, v in want.items():
        assert (result[k] is None and v is None) or result[k] == pytest.approx(v), k


def test_ungrouped_descending_order(spark):
    rows = [(None, i, i % 7) for i in range(100)]
    df = spark.createDataFrame([(r[1], r[2]) for r in rows], "o INT, v BIGINT")
    got = ordered_scan(df, [], [F.col("o").desc()], "v", "r", op="sum", inclusive=True, slices=4)
    result = {r.o: r.r for r in got.collect()}
    assert result[99] == 99 % 7
    assert result[0] == sum(i % 7 for i in range(100))
