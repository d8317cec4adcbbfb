"""GCD and reporting-line jobs: worked examples, brute force and SQL statements."""

from __future__ import annotations

import math
import os
import random

import pytest
from oracle import assert_matches_sql

from tripflow.operators import pairs
from tripflow.plans import pair_jobs


def _fib(n):
    a, b = 0, 1
    for _ in range(n):
        a, b = b, a + b
    return a


def test_gcd_cases(spark):
    rows = [(12, 18), (12, 18), (7, 7), (0, 5), (5, 0), (0, 0), (1, 2147483647), (None, 4), (None, None),
            (_fib(46), _fib(45)), (_fib(45), _fib(46))]
    got = {(r.a, r.b): r.gcd for r in pairs.pairwise_gcd(spark.createDataFrame(rows, "a INT, b INT")).collect()}
    assert len(got) == len(set(rows))
    assert got[(12, 18)] == 6 and got[(7, 7)] == 7 and got[(0, 5)] == 5 and got[(5, 0)] == 5
    assert got[(0, 0)] == 0 and got[(1, 2147483647)] == 1 and got[(None, 4)] == 4 and got[(None, None)] is None
    assert got[(_fib(46), _fib(45))] == 1


def test_gcd_matches_math(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(0, 2**31), rnd.randrange(0, 2**31)) for _ in range(300)]
    rows += [(rnd.randrange(0, 1000) * 6, rnd.randrange(0, 1000) * 4) for _ in range(300)]
    got = pairs.pairwise_gcd(spark.createDataFrame(rows, "a INT, b INT")).collect()
    assert all(r.gcd == math.gcd(r.a, r.b) for r in got)


def _staff(spark, edges):
    return spark.createDataFrame(edges, "emp_id BIGINT, reports_to BIGINT")


def _walk_depth(edges, cap=None):
    parent = dict(edges)
    out = {}
    for e in parent:
        seen, node, d = set(), e, 0
        while True:
            if node not in parent or parent[node] is None:
                out[e] = d
                break
            if node in seen:
                out[e] = -1
                break
            seen.add(node)
            node, d = parent[node], d + 1
        if cap is not None and out[e] > cap:
            out[e] = -1
    return out


def _chain_graph():
    # Root 0, a chain 1..25, a 3-cycle 26-27-28 with 29 leading into it,
    # a self-loop 30, a small tree under 31, and 40 reporting to an unlisted 99.
    edges = [(0, None)] + [(i, i - 1) for i in range(1, 26)]
    edges += [(26, 28), (27, 26), (28, 27), (29, 28), (30, 30), (31, 0)]
    edges += [(32 + k, 31 + k // 3) for k in range(6)] + [(40, 99)]
    return edges


@pytest.mark.parametrize(
    "module,name",
    [
        (pair_jobs, "distinct_pairs"), (pair_jobs, "pairwise_gcd"),
        
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, module, name, folder):
    table_dir = os.path.join(data_dir, folder)
    df = getattr(module, name)(spark, table_dir)
    assert_matches_sql(df, getattr(module, f"{name.upper()}_SQL"), table_dir)


def test_gcd_keeps_the_other_side_of_a_null_or_zero(spark):
    rows = [(-5, None), (None, -7), (-2147483648, 0), (0, -4), (0, 0), (None, None), (-12, 18)]
    got = {(r.a, r.b): r.gcd for r in pairs.pairwise_gcd(spark.createDataFrame(rows, "a INT, b INT")).collect()}
    assert list(map(got.get, rows)) == [-5, -7, -2147483648, -4, 0, None, 6]
