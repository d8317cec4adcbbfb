"""The chain from raw trip files to counters, and a rerun of it."""

from __future__ import annotations

import os

import pytest
from oracle import assert_matches_sql, normalized

from tripflow.plans import replay_jobs
from tripflow.schemas import TRIP_CSV_COLUMNS
from tripflow.streaming.live_counts import popular_destination


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counters_match_sql_also_after_a_rerun(spark, data_dir, folder):
    table_dir = os.path.join(data_dir, folder)
    for _ in range(2):
        counters = replay_jobs.history_replay_job(spark, table_dir)
        assert_matches_sql(counters, replay_jobs.HISTORY_REPLAY_JOB_SQL, table_dir)


def test_an_added_file_that_sorts_first_counts_like_a_fresh_run(spark, tmp_path):
    header = ",".join(TRIP_CSV_COLUMNS)
    base = str(tmp_path)

    def trip(minute, zone):
        times = f"03/01/2019 10:{minute:02d}:00 AM,03/01/2019 11:{minute:02d}:00 AM"
        return f"1,{times},1,2.5,1,N,{zone},7,1,10,0,0.5,1,0,0.3,11.8"

    def store_files(files):
        rows = [(name, n, line) for name, trips in files.items() for n, line in enumerate([header, *trips], 1)]
        spark.createDataFrame(rows, "src_file STRING, line_no BIGINT, line STRING").write.mode("append").parquet(f"{base}/trip_files.parquet")

    store_files({"b.csv": [trip(1, 5), trip(2, 5)]})
    replay_jobs.history_replay_job(spark, base).collect()
    store_files({"a.csv": [trip(3, 6)]})
    found = {(r.family, r.PULocationID, r.DOLocationID): r.value for r in replay_jobs.history_replay_job(spark, base).collect()}
    assert found == {
        ("total_active", None, None): 0, ("active_by_location", 5, None): 0, ("active_by_location", 6, None): 0,
        ("route", 5, 7): 2, ("route", 6, 7): 1,
    }


def test_popular_destination_comes_from_the_counters(spark):
    rows = [("route", 5, 7, 3), ("route", 5, 6, 3), ("route", 5, 8, 1), ("route", 6, 8, 9), ("active_by_location", 5, None, 4)]
    counters = spark.createDataFrame(rows, "family STRING, PULocationID INT, DOLocationID INT, value BIGINT")
    assert normalized(popular_destination(counters, 5).collect()) == [(5, 6, 3)]
    assert popular_destination(counters, 9).collect() == []
