"""Event feed: decoding, redelivery, pairing, counters and the restartable live job."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from tripflow.operators import trip_feed
from tripflow.plans import feed_jobs
from tripflow.schemas import MESSAGE_SCHEMA
from tripflow.sources import topic
from tripflow.streaming import live_counts

T0 = datetime(2019, 3, 1, 10, 0, 0)


def _start(trip_id, minute, zone):
    return {"trip_id": trip_id, "VendorID": 1, "tpep_pickup_datetime": f"2019-03-01T10:{minute:02d}:00",
            "PULocationID": zone}


def _end(trip_id, minute, zone):
    return {"trip_id": trip_id, "tpep_dropoff_datetime": f"2019-03-01T10:{minute:02d}:00", "DOLocationID": zone,
            "store_and_fwd_flag": False, "total_amount": 12.5}


def records(spark, rows):
    """Topic records from (partition, offset, arrival minute, payload) tuples.

    These records are made up for the tests. A str payload is sent as is (bad
    JSON); a dict is serialised.
    """
    data = []
    for part, off, minute, payload in rows:
        value = payload if isinstance(payload, str) else json.dumps(payload)
        key = str(payload["trip_id"]).encode() if isinstance(payload, dict) and "trip_id" in payload else None
        data.append(("trip_feed", part, off, T0 + timedelta(minutes=minute), key, value.encode()))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


FEED = [
    (0, 0, 0, _start(1, 0, 5)),
    (1, 0, 1, _end(3, 20, 7)),      # end of trip 3 arrives before its start
    (0, 1, 2, _start(2, 5, 5)),     # trip 2 never ends
    (0, 2, 3, _start(3, 10, 6)),
    (1, 1, 21, _end(1, 20, 7)),
    (0, 3, 25, _start(1, 0, 5)),    # redelivered copy of trip 1's start
    (1, 2, 26, "{not json"),
    (1, 3, 27, {"VendorID": 2, "tpep_pickup_datetime": "2019-03-01T10:30:00"}),
    (1, 4, 28, {"trip_id": 9, "tpep_pickup_datetime": "2019-03-01T10:30:00",
                "tpep_dropoff_datetime": "2019-03-01T10:40:00"}),
    (1, 5, 29, {"trip_id": 10}),
    (1, 6, 30, {"trip_id": 11, "tpep_pickup_datetime": "yesterday"}),
]


def test_decode_sorts_out_bad_records(spark):
    events, quarantine = topic.decode(records(spark, FEED))
    reasons = {r.offset: r.reject_reason for r in quarantine.collect()}
    assert reasons == {2: "not_json", 3: "no_trip_id", 4: "both_times", 5: "no_time", 6: "bad_time"}
    assert events.count() == 6
    types = {(r.trip_id, r.event_type) for r in events.collect()}
    assert types == {(1, "start"), (1, "end"), (2, "start"), (3, "start"), (3, "end")}


def test_decode_takes_valid_json_only(spark):
    start = '"trip_id": 1, "tpep_pickup_datetime": "2019-03-01T10:00:00"'
    good = [f'{{{start}, "passenger_count": 1.0}}', f'{{{start}, "passenger_count": "many"}}', f' {{{start}, "x": {{"y": [1]}}}} \n']
    bad = [
        f"{{{start}}} and more", f"{{{start}}}}}", f"{{{start}}}{{{start}}}", f"{{{start}", f"[{{{start}}}]", "", "{}", "null",
        "{'trip_id': 1, 'tpep_pickup_datetime': '2019-03-01T10:00:00'}", '{"trip_id": 1, "tpep_pickup_datetime": "2019-03-01"}',
        '{"trip_id": "1", "tpep_pickup_datetime": "2019-03-01T10:00:00"}',
    ]
    sent = records(spark, [(0, i, 0, text) for i, text in enumerate(good + bad)])
    broken = F.concat(F.encode(F.lit(f'{{{start}, "x": "'), "UTF-8"), F.unhex(F.lit("FF")), F.encode(F.lit('"}'), "UTF-8"))
    sent = sent.unionByName(sent.where("offset = 0").withColumn("offset", F.lit(99).cast("long")).withColumn("value", broken))
    decoded, quarantine = topic.decode(sent)
    assert {r.offset: r.passenger_count for r in decoded.collect()} == {0: 1, 1: None, 2: None}
    assert quarantine.count() == len(bad) + 1


def test_counts_over_the_whole_feed(spark):
    events, _ = topic.decode(records(spark, FEED))
    deduped = trip_feed.dedup_events(events)
    assert deduped.count() == 5
    pairs, trips = trip_feed.pair_trips(deduped), trip_feed.started_trips(deduped)
    assert {(r.trip_id, r.PULocationID, r.DOLocationID) for r in pairs.collect()} == {(1, 5, 7), (3, 6, 7)}
    assert trip_feed.trips_started(deduped).first().trips_started == 3
    assert {r.PULocationID: r.trips_started for r in trip_feed.starts_by_zone(deduped).collect()} == {5: 2, 6: 1}
    assert trip_feed.active_trips(trips).first().active_trips == 1
    by_zone = {r.PULocationID: r.active_trips for r in trip_feed.active_by_zone(trips).collect()}
    assert by_zone == {5: 1, 6: 0}
    routes = {(r.PULocationID, r.DOLocationID): r.trips for r in trip_feed.route_counts(pairs).collect()}
    assert routes == {(5, 7): 1, (6, 7): 1}


def test_rebuilt_trips_take_defaults_for_missing_events_only(spark):
    rows = [
        (0, 0, 5, _start(1, 0, 5)), (1, 0, 2, _end(1, 20, 7)),           # both events, the end first
        (0, 1, 6, _start(2, 5, 0)),                                       # no end
        (1, 1, 7, _end(3, 30, 8)), (1, 2, 8, {**_end(3, 30, 8), "total_amount": 99}),  # no start, two ends
    ]
    trips = {r.trip_id: r for r in trip_feed.rebuild_trips(topic.decode(records(spark, rows))[0]).collect()}
    assert sorted(trips) == [1, 2, 3]
    assert (trips[1].VendorID, trips[1].PULocationID, trips[1].DOLocationID) == (1, 5, 7)
    assert (trips[1].tpep_pickup_datetime, trips[1].tpep_dropoff_datetime) == (T0, T0 + timedelta(minutes=20))
    assert (trips[1].store_and_fwd_flag, float(trips[1].total_amount), trips[1].tip_amount) == ("N", 12.5, None)
    assert (trips[2].total_amount, trips[2].trip_distance, trips[2].passenger_count) == (0, 0, 0)
    assert (trips[2].PULocationID, trips[2].DOLocationID, trips[2].tpep_dropoff_datetime, trips[2].store_and_fwd_flag) == (0, None, None, None)
    assert (trips[3].VendorID, trips[3].tpep_pickup_datetime, float(trips[3].total_amount)) == (None, None, 12.5)


def test_rebuilding_appends_a_row_for_every_trip(spark, small_dir):
    events = topic.decode(spark.read.parquet(f"{small_dir}/trip_messages.parquet"))[0]
    for _ in range(2):
        assert feed_jobs.trips_rebuild_from_feed(spark, small_dir).count() == events.select("trip_id").distinct().count()


def test_end_not_after_start_is_not_a_pair(spark):
    rows = [(0, 0, 0, _start(4, 30, 5)), (0, 1, 1, _end(4, 30, 8)), (0, 2, 2, _end(5, 10, 8))]
    deduped = trip_feed.dedup_events(topic.decode(records(spark, rows))[0])
    assert trip_feed.pair_trips(deduped).count() == 0
    assert trip_feed.active_trips(trip_feed.started_trips(deduped)).first().active_trips == 1


def _counters(df):
    return {(r.family, r.PULocationID, r.DOLocationID): r.value for r in df.collect()}


def test_live_counters_resume_without_double_counting(spark, tmp_path):
    src = tmp_path / "records"
    state, counters = str(tmp_path / "state"), str(tmp_path / "counters")
    records(spark, FEED[:4]).coalesce(1).write.parquet(str(src / "batch=0"))
    stream = topic.record_files_stream(spark, str(src), file_glob="*.parquet")
    first = _counters(live_counts.run_until_caught_up(stream, state, counters))
    # trip 3's end arrived first but pairs with its start within the same batch
    assert first[("total_active", None, None)] == 2
    assert first[("active_by_location", 5, None)] == 2
    assert first[("active_by_location", 6, None)] == 0
    assert {k: v for k, v in first.items() if k[0] == "route"} == {("route", 6, 7): 1}

    # a second batch lands; the restarted job reads only the new files
    records(spark, FEED[4:]).coalesce(1).write.parquet(str(src / "batch=1"))
    stream = topic.record_files_stream(spark, str(src), file_glob="*.parquet")
    second = _counters(live_counts.run_until_caught_up(stream, state, counters))
    assert second[("total_active", None, None)] == 1
    assert second[("active_by_location", 5, None)] == 1
    assert {k: v for k, v in second.items() if k[0] == "route"} == {("route", 6, 7): 1, ("route", 5, 7): 1}

    # nothing new: running again changes nothing
    stream = topic.record_files_stream(spark, str(src), file_glob="*.parquet")
    assert _counters(live_counts.run_until_caught_up(stream, state, counters)) == second


def test_live_counters_take_events_from_a_partition_hours_behind(spark, tmp_path):
    src, state, counters = (str(tmp_path / name) for name in ("records", "state", "counters"))
    steps = [
        [(0, 0, 600, _start(1, 0, 5)), (0, 1, 601, _start(2, 1, 5)), (0, 2, 602, _end(4, 30, 8))],
        [(1, 0, 480, _start(3, 2, 5))],                                   # read two hours late
        [(1, 1, 1022, _start(4, 3, 5)), (1, 2, 1023, _end(1, 40, 7))],    # a start seven hours after its end
        [(0, 3, 1030, _start(4, 3, 5)), (0, 4, 1031, _end(4, 30, 8))],    # copies of a finished trip
    ]
    active = []
    for number, step in enumerate(steps):
        records(spark, step).coalesce(1).write.parquet(f"{src}/batch={number}")
        stream = topic.record_files_stream(spark, src, file_glob="*.parquet")
        found = _counters(live_counts.run_until_caught_up(stream, state, counters))
        active.append(found["total_active", None, None])
        assert found["active_by_location", 5, None] == active[-1]
    assert active == [2, 3, 2, 2]
    assert {k[1:]: v for k, v in found.items() if k[0] == "route"} == {(5, 7): 1, (5, 8): 1}


def test_idle_moments_match_a_replay_of_each_zone(spark, small_dir):
    deduped = trip_feed.dedup_events(topic.decode(spark.read.parquet(f"{small_dir}/trip_messages.parquet"))[0])
    changes = {}
    for row in deduped.where("event_type = 'start'").collect():
        changes.setdefault(row.PULocationID, []).append((row.event_time, 1))
    for row in trip_feed.pair_trips(deduped).collect():
        changes[row.PULocationID].append((row.end_time, -1))
    want = set()
    for zone, moves in changes.items():
        for at in {t for t, d in moves if d < 0}:
            if sum(d for t, d in moves if t <= at) == 0:
                following = [t for t, d in moves if d > 0 and t > at]
                want.add((zone, at, sum(t == at and d < 0 for t, d in moves), min(following, default=None)))
    assert {tuple(r) for r in feed_jobs.zone_idle_moments(spark, small_dir).collect()} == want


def test_event_times_decode_as_wall_clock(spark):
    sent = records(spark, FEED[:5])
    events, quarantine = topic.decode(sent)
    assert quarantine.count() == 0
    back = events.select("trip_id", "event_type", F.col("event_time").cast("string").alias("t")).collect()
    assert {(r.trip_id, r.event_type, r.t) for r in back} == {
        (1, "start", "2019-03-01 10:00:00"), (3, "end", "2019-03-01 10:20:00"), (2, "start", "2019-03-01 10:05:00"),
        (3, "start", "2019-03-01 10:10:00"), (1, "end", "2019-03-01 10:20:00"),
    }


@pytest.mark.parametrize(
    "name",
    ["messages_decode", "topic_delivery_audit", "stream_dedup", "stream_trips_started", "stream_starts_by_location",
     "stream_location_sessions", "stream_pair_trips", "stream_active_trips", "stream_active_by_location",
     "stream_route_counts", "stream_popular_destination", "popular_destination_for_origin",
     "stream_late_event_report", "stream_zone_departures_window", "live_active_trips_job"],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, folder):
    table_dir = os.path.join(data_dir, folder)
    df = getattr(feed_jobs, name)(spark, table_dir)
    assert_matches_sql(df, getattr(feed_jobs, f"{name.upper()}_SQL"), table_dir)
