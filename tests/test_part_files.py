"""Streaming jobs read a table that is a folder of part files like one that is a single file."""

from __future__ import annotations

import datetime
import os

from tripflow.operators.events import iso_text
from tripflow.plans import feed_jobs, ledger_jobs


def _as_part_files(spark, small_dir, name, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))


def test_ledger_sum_stream(spark, small_dir, tmp_path):
    _as_part_files(spark, small_dir, "grouping_lines", tmp_path)
    want = ledger_jobs.csv_groupby_sum_job(spark, small_dir).collect()
    for folder in (small_dir, str(tmp_path)):
        assert sorted(ledger_jobs.group_sum_stream(spark, folder).collect()) == sorted(want)


def test_live_counters(spark, small_dir, tmp_path):
    _as_part_files(spark, small_dir, "trip_messages", tmp_path)
    want = feed_jobs.live_active_trips_job(spark, small_dir).collect()
    assert want
    assert sorted(feed_jobs.live_active_trips_job(spark, str(tmp_path)).collect(), key=repr) == sorted(want, key=repr)


def test_event_times_do_not_depend_on_the_session_zone(spark):
    times = [datetime.datetime(2019, 3, 10, 2, 30), datetime.datetime(2019, 3, 10, 2, 30, 0, 500000)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(r[0] for r in rows.select(iso_text(rows["t"])).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2019-03-10T02:30:00", "2019-03-10T02:30:00.500000"]
