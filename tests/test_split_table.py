"""Split tables: only touched parts are rewritten, repeated steps change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripflow.sources.split_table import MAX_APPENDS, SplitTable

SCHEMA = "k INT, n BIGINT"


def add(old, new):
    return old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    return SplitTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], parts=8)


def rows(df):
    return {r.k: r.n for r in df.collect()}


def test_a_merge_leaves_other_parts_as_they_are(spark, table):
    assert (table.step, rows(table.read())) == (-1, {})
    table.merge(0, spark.createDataFrame([(k, 1) for k in [None, *range(40)]], SCHEMA), add)
    before = set(table.read().inputFiles())
    table.merge(1, spark.createDataFrame([(3, 5)], SCHEMA), add)
    assert rows(table.read()) == {**dict.fromkeys([None, *range(40)], 1), 3: 6}
    assert len(before - set(table.read().inputFiles())) == 1


def test_a_repeated_step_counts_once_also_for_a_new_object(spark, table):
    change = spark.createDataFrame([(1, 2)], SCHEMA)
    for step in (0, 0, 1, 2, 2):
        table.merge(step, change, add)
    again = SplitTable(spark, table.root, SCHEMA, ["k"], parts=8)
    again.merge(2, change, add)
    assert (again.step, rows(again.read())) == (2, {1: 6})


def test_a_lookup_reads_the_part_of_its_key(spark, table):
    table.replace(0, spark.createDataFrame([(k, k) for k in [None, *range(40)]], SCHEMA))
    found = table.lookup(k=7)
    assert rows(found) == {7: 7}
    assert rows(table.lookup(k=None)) == {None: None}
    assert rows(table.lookup(k=99)) == {}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_part" in plan


def test_appended_pieces_are_joined_in_time(spark, table):
    for step in range(MAX_APPENDS + 2):
        table.append(step, spark.createDataFrame([(1, step)], SCHEMA))
    table.append(step, spark.createDataFrame([(1, 99)], SCHEMA))
    assert sorted(r.n for r in table.read().collect()) == list(range(MAX_APPENDS + 2))
    assert len(table.read().inputFiles()) <= 3


def test_a_part_can_become_empty(spark, table):
    table.merge(0, spark.createDataFrame([(1, 1), (2, 2)], SCHEMA), add)
    table.merge(1, spark.createDataFrame([(1, 1)], SCHEMA), lambda old, new: add(old, new).where("k != 1"))
    assert rows(table.read()) == {2: 2}


def test_two_writers_do_not_overwrite_each_other(spark, table):
    other = SplitTable(spark, table.root, SCHEMA, ["k"], parts=8)
    change = spark.createDataFrame([(1, 1)], SCHEMA)
    assert other.step == -1
    table.merge(0, change, add)
    with pytest.raises(RuntimeError):
        other._publish(0, {})
