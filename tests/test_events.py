"""Trip events: reshape rules, paging, JSON messages and once-only publishing."""

from __future__ import annotations

import json
import os
from datetime import datetime
from pathlib import Path

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F
from trips_fixture import trips_frame

from tripflow.operators import events
from tripflow.plans import event_jobs
from tripflow.session import work_root
from tripflow.sources import store, topic


def test_six_trips_reshape(spark):
    trips = trips_frame(spark, repeat_first=2)
    kept = events.distinct_trips(events.keep_trips(trips))
    assert sorted(r.trip_id for r in kept.collect()) == [0, 1, 3, 4]
    ev = events.build_events(trips)
    assert ev.count() == 2 * kept.count() == 8
    start = ev.where("trip_id = 0 AND event_type = 'start'").first()
    end = ev.where("trip_id = 0 AND event_type = 'end'").first()
    assert start.PULocationID == 10 and start.DOLocationID is None and start.total_amount is None
    assert end.PULocationID is None and end.VendorID is None and end.DOLocationID == 20


def test_minute_boundaries(spark):
    base = "2019-01-05 10:00:00"
    rows = [
        (i, 1, base, end, 1, 1.0, 1, 2, "0.00", "1.00")
        for i, end in enumerate(["2019-01-05 09:59:30", base, "2019-01-05 10:00:59",
                                 "2019-01-05 10:01:00", "2019-01-05 10:01:01"])
    ] + [(9, 1, None, base, 1, 1.0, 1, 2, "0.00", "1.00")]
    trips = trips_frame(spark, rows)
    assert [r.trip_id for r in events.keep_trips(trips).collect()] == [4]
    assert [r.trip_id for r in events.keep_trips(trips, inclusive=True).orderBy("trip_id").collect()] == [3, 4]
    audit = {r.trip_id: (r.duration_seconds, r.reason) for r in events.short_trip_audit(trips).collect()}
    assert audit == {0: (-30.0, "negative"), 1: (0.0, "zero"), 2: (59.0, "under_minute"),
                     3: (60.0, "under_minute"), 9: (None, "missing_time")}


def test_counts_and_popular_destination(spark):
    trips = trips_frame(spark)
    routes = {(r.PULocationID, r.DOLocationID): r.trips for r in events.route_counts(trips).collect()}
    assert routes == {(10, 20): 1, (10, 30): 1, (20, 10): 2}
    best = {r.PULocationID: r.DOLocationID for r in events.popular_destinations(events.route_counts(trips)).collect()}
    assert best == {10: 20, 20: 10}
    t = datetime(2019, 1, 1)
    assert events.active_trips_at(trips, t).first().active_trips == 1
    assert {r.PULocationID: r.active_trips for r in events.active_by_zone_at(trips, t).collect()} == {10: 1}


def test_zone_durations_count_each_kept_trip_once(spark):
    trips = trips_frame(spark, repeat_first=2)
    kept = {r.trip_id: r for r in events.distinct_trips(events.keep_trips(trips)).collect()}
    got = {r.PULocationID: r for r in events.zone_durations(trips).collect()}
    assert sum(r.trips for r in got.values()) == len(kept)
    for zone, row in got.items():
        secs = [(t.tpep_dropoff_datetime - t.tpep_pickup_datetime).total_seconds()
                for t in kept.values() if t.PULocationID == zone]
        assert row.trips == len(secs) and row.max_duration_seconds == max(secs)
        assert abs(row.avg_duration_seconds - sum(secs) / len(secs)) < 1e-9


def test_page_positions_follow_order(spark, small_dir):
    page = event_jobs.events_page(spark, small_dir).orderBy("position").collect()
    assert [r.position for r in page] == list(range(1, 33))
    keys = [(r.event_time, r.trip_id, r.event_type != "start") for r in page]
    assert keys == sorted(keys)


def test_messages_carry_only_event_fields(spark):
    msgs = {(r.trip_id, r.event_type): r for r in events.event_messages(events.build_events(trips_frame(spark))).collect()}
    start = json.loads(msgs[(0, "start")].value)
    assert start == {"trip_id": 0, "VendorID": 1, "tpep_pickup_datetime": "2018-12-31T23:50:00", "PULocationID": 10}
    end = json.loads(msgs[(0, "end")].value)
    assert end["tpep_dropoff_datetime"] == "2019-01-01T00:10:00" and "PULocationID" not in end
    assert end["store_and_fwd_flag"] == "N" and end["total_amount"] == 20.0
    assert msgs[(0, "end")].key == "0"


def test_publish_sends_each_event_once(spark, tmp_path):
    msgs = events.event_messages(events.build_events(trips_frame(spark)))
    topic_dir = str(tmp_path / "topic")
    sent = [topic.publish_messages(part, "trip_feed", topic_dir=topic_dir).count()
            for part in (msgs.where("trip_id < 2"), msgs, msgs)]
    assert sent == [4, 4, 0]
    records = store.read_all(spark, topic_dir)
    assert records.count() == 8
    per_trip = records.groupBy(F.col("key").cast("string")).agg(F.countDistinct("partition").alias("p"))
    assert per_trip.where("p > 1").count() == 0
    for part in records.groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("offsets")).collect():
        assert part.offsets == list(range(len(part.offsets)))


def test_publishing_keeps_no_checkpoint_of_the_messages(spark, tmp_path):
    work_root(spark)
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(kept.rglob("*"))
    msgs = events.event_messages(events.build_events(trips_frame(spark)))
    assert topic.publish_messages(msgs, "trip_feed", topic_dir=str(tmp_path / "topic")).count() == 8
    assert kept.exists() and set(kept.rglob("*")) == before


@pytest.mark.parametrize("lost", ["publish", "record"])
def test_a_crash_while_publishing_sends_nothing_twice(spark, tmp_path, monkeypatch, lost):
    msgs = events.event_messages(events.build_events(trips_frame(spark)))
    topic_dir = str(tmp_path / "topic")
    topic.publish_messages(msgs.where("trip_id < 2"), "trip_feed", topic_dir=topic_dir)

    def crash(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        if lost == "publish":
            patched.setattr(topic.store, "publish", crash)
        else:
            patched.setattr(topic.SplitTable, "append", crash)
        topic.publish_messages(msgs, "trip_feed", topic_dir=topic_dir)
    topic.publish_messages(msgs.where("trip_id < 1"), "trip_feed", topic_dir=topic_dir)
    records = store.read_all(spark, topic_dir)
    assert records.count() == 8 == records.select("key", "value").distinct().count()
    for part in records.groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("offsets")).collect():
        assert part.offsets == list(range(len(part.offsets)))


def test_published_events_decode_and_a_rerun_returns_them_again(spark, small_dir):
    first = event_jobs.events_publish(spark, small_dir)
    again = event_jobs.events_publish(spark, small_dir)
    assert first.count() == again.count() > 0 and first.exceptAll(again).count() == 0
    root = store.default_root(spark, "trip-topic")
    records = spark.read.parquet(f"{root}/*/run=*")
    assert records.count() == first.count()
    decoded, rejected = topic.decode(records)
    assert rejected.count() == 0
    assert decoded.select("trip_id", "event_type").exceptAll(first.select("trip_id", "event_type")).count() == 0


@pytest.mark.parametrize(
    "name",
    ["trip_events_build", "short_trip_audit", "events_page", "active_trips_at_instant",
     "active_by_location_at_instant", "zone_route_counts", "zone_popular_destination", "trips_deduplicate",
     "zone_trip_durations", "zone_peak_active_trips"],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, folder):
    table_dir = os.path.join(data_dir, folder)
    df = getattr(event_jobs, name)(spark, table_dir)
    assert_matches_sql(df, getattr(event_jobs, f"{name.upper()}_SQL"), table_dir)
