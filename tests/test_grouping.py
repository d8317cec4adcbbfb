"""Ledger grouping: worked example, failure on bad fields, merge law, streaming."""

from __future__ import annotations

import os

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from tripflow.operators import grouping
from tripflow.operators.balances import account_balances
from tripflow.plans import ledger_jobs
from tripflow.sources import store
from tripflow.sources.ledger import account_entries, key_value_pairs

# Made-up ledger lines: key field 3, value field 2.
BATCH_ONE = ["x,5,1", "x,-2,1", "x,7,2", "x,9"]
BATCH_TWO = ["x,4,1", "x,6,01"]


def _lines(spark, lines, src="a.csv"):
    return spark.createDataFrame([(src, line) for line in lines], "src_file STRING, line STRING")


def test_worked_example_stats(spark):
    lines = _lines(spark, BATCH_ONE, "a.csv").unionByName(_lines(spark, BATCH_TWO, "b.csv"))
    got = {r["group"]: tuple(r)[1:] for r in grouping.group_stats(key_value_pairs(lines)).collect()}
    assert got == {1: (4, 13, -2, 6), 2: (1, 7, 7, 7)}


@pytest.mark.parametrize("bad", ["x,1.5,1", "x,5,", "x, 5,1", "x,5,99999999999999999999"])
def test_bad_field_fails_the_job(spark, bad):
    lines = _lines(spark, ["x,1,1", bad])
    with pytest.raises(Exception, match="not integer"):
        grouping.group_aggregate(key_value_pairs(lines), "count").collect()


def test_unknown_function_is_rejected():
    with pytest.raises(ValueError):
        grouping.aggregate_expr("median")


def test_merge_equals_one_pass(spark):
    one, two = _lines(spark, BATCH_ONE), _lines(spark, BATCH_TWO)
    merged = grouping.merge_stats(
        grouping.group_stats(key_value_pairs(one)), grouping.group_stats(key_value_pairs(two))
    )
    whole = grouping.group_stats(key_value_pairs(one.unionByName(two)))
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_each_file_is_folded_in_once(spark, tmp_path):
    root = str(tmp_path / "stats")
    one, two = (_lines(spark, batch).withColumn("src_file", F.lit(name)) for batch, name in ((BATCH_ONE, "a.csv"), (BATCH_TWO, "b.csv")))
    ledger_jobs.fold_ledger_files(spark, root, one)
    once = sorted(ledger_jobs.fold_ledger_files(spark, root, two).collect())
    again = sorted(ledger_jobs.fold_ledger_files(spark, root, one.unionByName(two)).collect())
    assert once == again
    assert {r["group"]: r["n_lines"] for r in once} == {1: 4, 2: 1}


def test_a_small_file_leaves_most_of_the_stats_alone(spark, tmp_path):
    root = str(tmp_path / "stats")
    lines = spark.range(500).select(F.lit("a.csv").alias("src_file"), F.concat_ws(",", F.lit(1), F.lit(5), "id").alias("line"))
    before = set(ledger_jobs.fold_ledger_files(spark, root, lines).inputFiles())
    late = spark.createDataFrame([("b.csv", "2,7,42")], lines.schema)
    after = ledger_jobs.fold_ledger_files(spark, root, late)
    assert len(before - set(after.inputFiles())) == 1
    assert tuple(after.where("`group` = 42").first()) == (42, 2, 12, 5, 7)


def test_an_interrupted_file_is_folded_in_by_the_next_call(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "stats")
    one, two = (_lines(spark, batch).withColumn("src_file", F.lit(name)) for batch, name in ((BATCH_ONE, "a.csv"), (BATCH_TWO, "b.csv")))

    def crash(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(ledger_jobs.grouping, "group_stats", crash)
        ledger_jobs.fold_ledger_files(spark, root, one)
    with pytest.raises(ValueError, match="a.csv"):
        ledger_jobs.fold_ledger_files(spark, root, two)
    found = ledger_jobs.fold_ledger_files(spark, root, one.unionByName(two))
    assert {r["group"]: r["n_lines"] for r in found.collect()} == {1: 4, 2: 1}


def test_result_independent_of_partitioning(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "grouping_lines.parquet"))
    a = sorted(grouping.group_stats(key_value_pairs(lines)).collect())
    b = sorted(grouping.group_stats(key_value_pairs(lines.repartition(7))).collect())
    assert a == b


def test_sum_job_writes_json_lines(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "grouping_lines.parquet"))
    out = str(tmp_path / "sums")
    first = ledger_jobs.grouping_job(lines, out, "sum")
    second = ledger_jobs.grouping_job(lines, out, "sum")
    assert sorted(first.collect()) == sorted(second.collect())
    text = spark.read.text(store.current_path(spark, out)).first()[0]
    assert text.startswith('{"group":')


def test_failed_job_writes_nothing(spark, tmp_path):
    out = str(tmp_path / "sums")
    with pytest.raises(Exception):
        ledger_jobs.grouping_job(_lines(spark, ["x,1,1", "x,a,1"]), out, "sum")
    assert store.current_path(spark, out) is None


@pytest.mark.parametrize(
    "name,sql",
    [
        ("group_count", "GROUP_COUNT_SQL"), ("ledger_key_histogram", "LEDGER_KEY_HISTOGRAM_SQL"), ("group_min", "GROUP_MIN_SQL"), ("group_max", "GROUP_MAX_SQL"),
        ("group_all_stats", "GROUP_ALL_STATS_SQL"), ("csv_groupby_sum_job", "GROUP_SUM_SQL"),
        ("group_merge_batches", "GROUP_ALL_STATS_SQL"), ("grouping_line_audit", "GROUPING_LINE_AUDIT_SQL"),
        ("ledger_balances", "LEDGER_BALANCES_SQL"),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, sql, folder):
    table_dir = os.path.join(data_dir, folder)
    assert_matches_sql(getattr(ledger_jobs, name)(spark, table_dir), getattr(ledger_jobs, sql), table_dir)


def test_balances_follow_the_record_numbers_of_all_files(spark):
    # Made-up lines: record, amount, account, currency.
    one = _lines(spark, ["3,-9,1,EUR", "1,5,1,EUR", "2,-7,1,USD", "9,4", "", "4,1,2"], "b.csv")
    two = _lines(spark, ["2,+1,01,EUR", "3,2,1,EUR", "5,3,1,EUR,note", "6,-3,1,EUR", "4,1,2", "7,0,1,"], "a.csv")
    found = account_balances(account_entries(one.unionByName(two))).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        (1, "EUR"): (-1, -1, 3), (1, "USD"): (-7, -7, 2), (1, ""): (0, 0, 7), (2, None): (2, 2, 4),
    }
    assert account_balances(account_entries(one.limit(0))).collect() == []
    with pytest.raises(Exception, match="not integer"):
        account_balances(account_entries(_lines(spark, ["x,1,1,EUR"]))).collect()


def test_stream_survives_restart(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "grouping_lines.parquet"))
    parts = lines.withColumn("_part", F.abs(F.hash("line")) % 4)
    source = tmp_path / "ledger"
    for i in range(2):
        parts.where(F.col("_part") == i).drop("_part").write.parquet(str(source / f"batch{i}"))
    checkpoint, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    ledger_jobs.ledger_sums_stream(spark, str(source / "*"), checkpoint, out, file_glob="*.parquet")
    for i in range(2, 4):
        parts.where(F.col("_part") == i).drop("_part").write.parquet(str(source / f"batch{i}"))
    final = ledger_jobs.ledger_sums_stream(spark, str(source / "*"), checkpoint, out, file_glob="*.parquet")
    expected = grouping.group_aggregate(key_value_pairs(lines), "sum")
    assert sorted(final.collect()) == sorted(expected.collect())


def test_waiting_ledger_files_are_summed_and_published_together(spark, tmp_path):
    for i in range(5):
        rows = [("f.csv", f"{i},{i},{key}") for key in (7, 8 + i)]
        spark.createDataFrame(rows, "src_file string, line string").write.parquet(str(tmp_path / f"ledger/file{i}"))
    source, checkpoint, out = (str(tmp_path / name) for name in ("ledger/*", "ckpt", "out"))
    final = ledger_jobs.ledger_sums_stream(spark, source, checkpoint, out, file_glob="*.parquet")
    assert sorted(map(tuple, final.collect())) == [(7, 10), *((8 + i, i) for i in range(5))]
    assert len(store.committed_runs(spark, out)) == 1
