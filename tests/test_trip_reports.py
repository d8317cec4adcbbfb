"""Per-trip tip and speed reports: worked examples and direct SQL statements."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from oracle import assert_matches_sql
from trips_fixture import trips_frame

from tripflow.operators import tips
from tripflow.plans import trip_reports


def _rows(df, key="trip_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def D(x):
    return None if x is None else Decimal(x)


def test_six_trip_report(spark):
    got = _rows(tips.trip_report(trips_frame(spark, repeat_first=0)))
    expect = {
        0: ("0.1000", "-0.0163", "-0.0104", None, 0),
        1: ("0.2000", "0.0838", "0.0896", "0.1000", 1),
        2: ("0.0313", "-0.0850", "-0.0792", "-0.2188", 1),
        3: (None, None, None, None, 1),
        4: ("0.2500", "0.1338", "0.0000", None, 0),
        5: ("0.0000", "-0.1163", "0.0000", "-0.1406", 0),
    }
    for tid, (share, g, v, longer, flag) in expect.items():
        r = got[tid]
        assert (r["tip_share"], r["diff_global"], r["diff_vendor"], r["diff_longer"], r["speed_flag"]) == (
            D(share), D(g), D(v), D(longer), flag
        ), tid


def test_six_trip_stated_report(spark):
    got = _rows(tips.trip_report_stated(trips_frame(spark)))
    same_date = {0: None, 1: "0.1000", 2: None, 3: None, 4: None, 5: "-0.0313"}
    rank = {0: 2, 1: 3, 2: 1, 3: 1, 4: 2, 5: 1}
    for tid in range(6):
        assert got[tid]["diff_longer_same_date"] == D(same_date[tid]), tid
        assert got[tid]["speed_rank"] == rank[tid], tid


def test_one_row_per_trip_with_repeats(spark):
    df = tips.trip_report(trips_frame(spark, repeat_first=3))
    assert df.count() == 6


def test_no_inequality_join_in_plan(spark):
    plan = tips.trip_report(trips_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "tip_share", "tip_share_vs_global", "tip_share_vs_vendor", "tip_share_vs_longer",
        "tip_share_vs_longer_same_date", "trip_speed", "speed_flag", "speed_rank", "trip_report",
        "trip_report_stated",
    ],
)
def test_matches_sql(spark, small_dir, name):
    df = getattr(trip_reports, name)(spark, small_dir)
    assert_matches_sql(df, getattr(trip_reports, f"{name.upper()}_SQL"), small_dir)


@pytest.mark.parametrize("name", [
    "tip_share_vs_global", "tip_share_vs_vendor", "tip_share_vs_longer", "tip_share_vs_longer_same_date", "speed_flag",
    "speed_rank", "trip_report", "trip_report_stated",
])
def test_matches_sql_on_odd_rows(spark, data_dir, name):
    table_dir = os.path.join(data_dir, "odd")
    df = getattr(trip_reports, name)(spark, table_dir)
    assert_matches_sql(df, getattr(trip_reports, f"{name.upper()}_SQL"), table_dir)
