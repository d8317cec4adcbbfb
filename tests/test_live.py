"""Streams over the event topic: any batches, any stops and late events give the batch result."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from oracle import assert_matches_sql, normalized
from pyspark.sql import functions as F
from test_feed import T0, _end, _start, records

from tripflow.plans import feed_jobs
from tripflow.sources import topic
from tripflow.streaming import live_counts, live_departures, live_destinations, live_events


def _minutes(text):
    return datetime.fromisoformat(f"2019-03-01T{text}")


def _departures(spark, src, root, partitions=2):
    stream = topic.record_files_stream(spark, src, file_glob="*.parquet")
    rows = live_departures.run_until_caught_up(stream, root, partitions).collect()
    return {(r.family, r.PULocationID, r.session_start): (r.session_end, r.value) for r in rows}


@pytest.mark.parametrize("name", ["live_departures_job", "live_distinct_events", "live_finished_trips", "live_destination_lookup", "destination_lookup_job"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, folder):
    table_dir = os.path.join(data_dir, folder)
    assert_matches_sql(getattr(feed_jobs, name)(spark, table_dir), getattr(feed_jobs, f"{name.upper()}_SQL"), table_dir)


def test_a_late_start_extends_a_session_and_joins_two(spark, tmp_path):
    src, root = str(tmp_path / "records"), str(tmp_path / "root")
    steps = [
        [(0, 0, 0, _start(1, 0, 5)), (1, 0, 50, _start(2, 50, 5)), (0, 1, 51, _start(3, 10, 6))],
        [(0, 2, 52, _start(1, 0, 5)), (0, 3, 53, _start(4, 25, 5))],     # a copy, and a start between both sessions
        [(1, 1, 54, "{not json"), (1, 2, 55, _start(5, 59, 6))],
    ]
    seen = []
    for number, step in enumerate(steps):
        records(spark, step).coalesce(1).write.parquet(f"{src}/batch={number}")
        seen.append(_departures(spark, src, root))
    assert [found["total_started", None, None][1] for found in seen] == [3, 4, 5]
    sessions = [{k[1:]: v for k, v in found.items() if k[0] == "location_session"} for found in seen]
    assert sessions[0][5, _minutes("10:00")] == (_minutes("10:30"), 1) and sessions[0][5, _minutes("10:50")] == (_minutes("11:20"), 1)
    assert {k: v for k, v in sessions[1].items() if k[0] == 5} == {(5, _minutes("10:00")): (_minutes("11:20"), 3)}
    assert sessions[2][6, _minutes("10:59")] == (_minutes("11:29"), 1)
    assert _departures(spark, src, root) == seen[-1]


@pytest.mark.parametrize("by", ["timestamp", "partition"])
def test_departures_and_late_events_do_not_depend_on_batches(spark, small_dir, tmp_path, by):
    whole = spark.read.parquet(f"{small_dir}/trip_messages.parquet")
    src, root = str(tmp_path / "records"), str(tmp_path / "root")
    partitions = [r[0] for r in whole.select("partition").distinct().orderBy("partition").collect()]
    if by == "partition":
        slices = [whole.where(F.col("partition") == p) for p in partitions]
    else:
        edges = whole.agg(F.percentile_approx(F.unix_micros("timestamp"), [0.3, 0.7])).first()[0]
        at = F.unix_micros("timestamp")
        slices = [whole.where(at < edges[0]), whole.where((at >= edges[0]) & (at < edges[1])), whole.where(at >= edges[1])]
    for number, part in enumerate(slices):
        part.coalesce(1).write.parquet(f"{src}/batch={number}")
        stream = topic.record_files_stream(spark, src, file_glob="*.parquet")
        found = live_departures.run_until_caught_up(stream, root, len(partitions))
    assert_matches_sql(found, feed_jobs.LIVE_DEPARTURES_JOB_SQL, small_dir)
    assert_matches_sql(live_departures.late_report(spark, root), feed_jobs.STREAM_LATE_EVENT_REPORT_SQL, small_dir)


def test_a_silent_partition_can_be_left_behind(spark, tmp_path):
    src, root = str(tmp_path / "records"), str(tmp_path / "root")
    rows = [(0, 0, 0, _start(1, 0, 5)), (1, 0, 1, _start(2, 50, 5)), (1, 1, 2, _start(3, 5, 5)), (1, 2, 200, _start(4, 59, 5))]
    records(spark, rows).coalesce(1).write.parquet(f"{src}/batch=0")
    stream = topic.record_files_stream(spark, src, file_glob="*.parquet")
    live_counts.until_caught_up(live_departures.start_late_report(stream, root, 2, available_now=True, patience="1 hour"))
    settled = live_departures.late_table(spark, root).read().collect()
    assert [(r.trip_id, r.lag_seconds) for r in settled] == [(3, 45 * 60)]
    assert normalized(settled) == normalized(live_departures.late_report(spark, root).collect())


def test_trips_pair_in_either_order_and_once_across_a_restart(spark, tmp_path):
    src, root = str(tmp_path / "records"), str(tmp_path / "log")
    steps = [
        [(0, 0, 0, _end(1, 20, 7)), (0, 1, 1, _start(2, 5, 5)), (0, 2, 2, _start(3, 30, 5))],
        [(1, 0, 3, _start(1, 0, 6)), (1, 1, 4, _end(2, 40, 8)), (1, 2, 5, _end(3, 30, 8)), (1, 3, 6, _end(2, 40, 8))],
        [(0, 3, 7, _end(1, 20, 7)), (0, 4, 8, _start(1, 0, 6))],
    ]
    for number, step in enumerate(steps):
        records(spark, step).coalesce(1).write.parquet(f"{src}/batch={number}")
        stream = topic.record_files_stream(spark, src, file_glob="*.parquet")
        live_counts.until_caught_up(live_events.start_log(live_events.finished_trips(stream), root, available_now=True))
    rows = spark.read.schema(live_events.PAIR_SCHEMA).parquet(f"{root}/rows").collect()
    assert sorted((r.trip_id, r.PULocationID, r.DOLocationID, r.start_time) for r in rows) == [
        (1, 6, 7, T0), (2, 5, 8, _minutes("10:05")),
    ]


def test_a_late_trip_corrects_earlier_destinations(spark, tmp_path):
    src, root = str(tmp_path / "records"), str(tmp_path / "root")
    steps = [
        [(0, 0, 0, _start(1, 0, 5)), (0, 1, 1, _end(1, 20, 8)), (0, 2, 2, _start(2, 0, 5)), (0, 3, 3, _end(2, 40, 7))],
        [(1, 0, 4, _end(3, 10, 7)), (1, 1, 5, _start(3, 5, 5)), (1, 2, 6, _end(1, 20, 8))],
    ]
    seen = []
    for number, step in enumerate(steps):
        records(spark, step).coalesce(1).write.parquet(f"{src}/batch={number}")
        stream = topic.record_files_stream(spark, src, file_glob="*.parquet")
        seen.append(normalized(live_destinations.run_until_caught_up(stream, root).collect()))
    assert seen[0] == [(5, _minutes("10:20"), 8, 1), (5, _minutes("10:40"), 7, 1)]      # a tie goes to the lower zone
    assert seen[1] == [(5, _minutes("10:10"), 7, 1)]
    found = live_destinations.look_up(spark, root, 5, _minutes("10:15")).collect()
    assert normalized(found) == seen[1]
    assert live_destinations.look_up(spark, root, 5, _minutes("10:05")).collect() == []
    assert live_destinations.look_up(spark, root, 999).collect() == []


def test_live_counters_run_without_python_workers(spark, tmp_path):
    trips = live_counts.trips_table(spark, str(tmp_path))
    plan = live_counts.counter_changes(live_counts._merge_trips(trips.read(), trips.read()), 0)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_a_destination_look_up_reads_one_part(spark, tmp_path):
    root = str(tmp_path / "counters")
    rows = [("route", zone, to, to) for zone in range(40) for to in (3, 4)] + [("active_by_location", 5, None, 4)]
    live_counts.counters_table(spark, root).replace(0, spark.createDataFrame(rows, live_counts.COUNTER_SCHEMA))
    assert normalized(live_counts.look_up_destination(spark, root, 5).collect()) == [(5, 4, 4)]
    assert live_counts.look_up_destination(spark, root, 999).collect() == []
    plan = live_counts.look_up_destination(spark, root, 5)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_part" in plan
