"""Weather reports and audience queries on hand-built rows with edge cases."""

from __future__ import annotations

import datetime as dt
from aerolith.operators import weather as wx

T = dt.datetime
# Made-up observations at the report boundaries.
OBS = [
    ("30417", "Kelport", 83.0, T(2024, 1, 24, 0, 0, 0)),      # exactly the cutoff and exactly 83
    ("30417", "Kelport", 90.5, T(2024, 1, 23, 23, 59, 59)),   # one second before the cutoff
    ("30417", "Kelport", 90.5, T(2024, 1, 23, 23, 59, 59)),   # repeated row
    ("30417", None, 70.0, T(2024, 2, 15, 8, 0, 0)),           # future row, null city
    ("07731", "Kelport", 84.0, T(2024, 1, 30, 10, 0, 0)),     # second ZIP of the same city
    ("07731", "Kelport", 86.0, T(2024, 1, 30, 10, 0, 0)),     # tied at the latest second
    ("07731", "Kelport", None, None),
]


def obs_df(spark):
    return spark.createDataFrame(OBS, "zip_code string, city string, temperature float, updated_date timestamp_ntz")


def test_lookback_keeps_cutoff_midnight_and_future_rows(spark):
    kept = wx.lookback_filter(obs_df(spark), "2024-01-31", 7).collect()
    assert len(kept) == 4
    assert all(r.updated_date >= T(2024, 1, 24) for r in kept)


def test_hot_areas_strictly_above_and_distinct(spark):
    got = sorted((r.zip_code, r.hotTemp) for r in wx.hot_areas(obs_df(spark)).collect())
    assert got == [("07731", 84.0), ("07731", 86.0), ("30417", 90.5)]


def test_city_mean_pools_zip_codes_and_null_city(spark):
    got = {r.city: r.avgTemp for r in wx.city_day_avg(obs_df(spark), "2024-01-31", 1).collect()}
    assert got == {"Kelport": 85.0, None: 70.0}


def test_latest_sums_ties_and_counts_them(spark):
    got = {(r.zip_code, r.city): (r.temperature, r.n_tied) for r in wx.latest_area_temperature(obs_df(spark)).collect()}
    assert got[("07731", "Kelport")] == (170.0, 2)
    assert got[("30417", "Kelport")] == (83.0, 1)


def test_well_sampled_is_strictly_more(spark):
    assert wx.well_sampled_areas(obs_df(spark), 3).count() == 0
    assert {r["count"] for r in wx.well_sampled_areas(obs_df(spark), 2).collect()} == {3}


def test_daily_area_avg_defaults_to_latest_day(spark):
    got = wx.daily_area_avg(obs_df(spark)).collect()
    assert [(r.zip_code, r.city, r.n_rows) for r in got] == [("30417", None, 1)]


def test_quality_report_counts(spark):
    got = {r.zip_code: r for r in wx.observation_quality_report(obs_df(spark)).collect()}
    z = got["30417"]
    assert (z.n_rows, z.n_dup, z.n_null_city, z.n_after, z.n_cities) == (4, 1, 1, 1, 1)
    assert got["07731"].n_null_time == 1


def test_top_cities_rank_order(spark):
    means = spark.createDataFrame([("b", 80.0), ("a", 80.0), (None, 90.0), ("c", None)], "city string, avgTemp double")
    got = [(r.rank, r.city) for r in wx.top_cities(means, 2).collect()]
    assert got == [(1, None), (2, "a")]


MEMBERS = [
    (1, 17, "M", "lawyer", "02134"), (2, 18, "M", "lawyer", "0213A"), (3, 25, "F", "lawyer", None),
    (4, 26, " F", "lawyer", "99999999999"), (5, 40, "F", "lawyer", "12345"), (6, 40, "F", "lawyer ", "1"),
    (7, 40, "F", "lawyer", "2"), (8, None, "F", "lawyer", "3"), (9, 22, "m", "Lawyer", "4"),
]
VISITS = [(2, "x/a"), (2, "x/a"), (3, "x/b"), (1, "x/a"), (None, "x/c"), (99, "x/c"), (9, "x/b")]


def members_df(spark):
    return spark.createDataFrame(MEMBERS, "user_id long, age int, gender string, occupation string, postcode string")


def visits_df(spark):
    rows = [(u, p, dt.datetime(2024, 1, 1)) for u, p in VISITS]
    return spark.createDataFrame(rows, "user_id long, page string, visited_at timestamp_ntz")


def test_hot_streaks_need_consecutive_hot_days(spark):
    # Made-up daily readings: a 3-day run, a 2-day run after a gap, a mild day between.
    days = {1: 90.0, 2: 85.0, 3: 84.0, 4: 70.0, 5: 88.0, 6: 89.0, 8: 95.0}
    rows = [("1", "a", t, T(2024, 1, d, 12, 0)) for d, t in days.items()] + [("1", "a", 60.0, T(2024, 1, 2, 1, 0))]
    obs = spark.createDataFrame(rows, "zip_code string, city string, temperature float, updated_date timestamp_ntz")
    got = [(r.first_day.day, r.last_day.day, r.n_days, r.peak_temp) for r in wx.hot_streaks(obs).collect()]
    assert got == [(1, 3, 3, 90.0)]
    assert wx.hot_streaks(obs, min_days=2).count() == 2
