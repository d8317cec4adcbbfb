"""Per-vendor reports: worked examples, SQL statements and repeat-insensitivity."""

from __future__ import annotations

import os

import pytest
from oracle import assert_matches_sql
from trips_fixture import trips_frame

from tripflow.operators import vendors
from tripflow.plans import trip_reports
from tripflow.sources.tables import read_table


def _by_vendor(df):
    return {r["VendorID"]: r.asDict() for r in df.collect()}


def test_six_trip_vendor_report(spark):
    got = _by_vendor(vendors.vendor_report(trips_frame(spark)))
    assert set(got) == {None, 1, 2}
    assert got[None]["avg_trip_distance"] == pytest.approx(0.5)
    assert got[None]["amount_variance"] is None
    assert got[1]["avg_trip_distance"] == pytest.approx(7 / 3)
    assert got[1]["amount_variance"] == pytest.approx(121.3333, abs=1e-4)
    assert got[2]["amount_variance"] == pytest.approx(800.0)
    assert [got[v]["daytime_trips"] for v in (None, 1, 2)] == [0, 1, 1]
    assert [got[v]["new_year_trips"] for v in (None, 1, 2)] == [0, 2, 0]
    assert [got[v]["max_cost_per_passenger"] for v in (None, 1, 2)] == [5.0, 10.0, 10.0]


def test_stated_report_counts_only_crossing_trips(spark):
    got = _by_vendor(vendors.vendor_report_stated(trips_frame(spark)))
    assert [got[v]["new_year_in_trip"] for v in (None, 1, 2)] == [0, 1, 0]


def test_repeated_rows_count_each_time(spark):
    got = _by_vendor(vendors.vendor_report(trips_frame(spark, repeat_first=2)))
    assert got[1]["new_year_trips"] == 4


@pytest.mark.parametrize(
    "name",
    [
        "vendor_report", "vendor_report_stated", "vendor_avg_distance", "vendor_amount_variance",
        "vendor_daytime_trips", "vendor_new_year_trips", "vendor_new_year_spanning",
        "vendor_max_cost_per_passenger",
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, folder):
    table_dir = os.path.join(data_dir, folder)
    df = getattr(trip_reports, name)(spark, table_dir)
    assert_matches_sql(df, getattr(trip_reports, f"{name.upper()}_SQL"), table_dir)


def test_hourly_profile_adds_up_to_daytime_trips(spark, small_dir):
    trips = read_table(spark, small_dir, "taxi_trips")
    profile = vendors.hourly_profile(trips)
    day = {r.VendorID: r.t for r in profile.where("pickup_hour BETWEEN 6 AND 17")
           .groupBy("VendorID").agg({"trips": "sum"}).withColumnRenamed("sum(trips)", "t").collect()}
    daytime = {r.VendorID: r.daytime_trips for r in vendors.by_vendor(trips, vendors.daytime_trips()).collect()}
    assert {k: v for k, v in daytime.items() if v} == day
    assert profile.agg({"trips": "sum"}).first()[0] == trips.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_profile_matches_sql(spark, data_dir, folder):
    table_dir = os.path.join(data_dir, folder)
    df = trip_reports.vendor_hourly_profile(spark, table_dir)
    assert_matches_sql(df, trip_reports.VENDOR_HOURLY_PROFILE_SQL, table_dir)
