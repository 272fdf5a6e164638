"""Results do not depend on the session time zone: every time here is a
zone-less wall-clock value, also across a daylight-saving gap."""

from __future__ import annotations

import datetime as dt
import json

from aerolith.operators import messages as msg
from aerolith.operators import weather as wx


def _run(spark, zone, fn):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(tuple(r) for r in fn().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_jobs_agree_across_time_zones(spark):
    gap = dt.datetime(2024, 3, 10, 2, 30, 0, 500000)  # inside the New York DST gap
    body = json.dumps({"location": {"name": "T"}, "current": {"temp_f": 50.0}})
    responses = spark.createDataFrame(
        [(1, 1, "00001", gap, 200, body), (2, 1, "00002", dt.datetime(2024, 3, 10, 3, 0, 1), 200, body)],
        "request_id long, sweep_id long, zipcode string, fetched_at timestamp_ntz, status int, body string",
    )
    obs = spark.createDataFrame(
        [("1", "a", 50.0, gap), ("1", "a", 60.0, dt.datetime(2024, 3, 9, 23, 0))],
        "zip_code string, city string, temperature float, updated_date timestamp_ntz",
    )
    jobs = [
        lambda: msg.fetch_observations(responses),
        lambda: msg.pack_messages(responses),
        lambda: wx.latest_area_temperature(obs),
        lambda: wx.area_daily_summary(obs),
        lambda: wx.lookback_filter(obs, "2024-03-10", 0),
    ]
    for job in jobs:
        assert _run(spark, "UTC", job) == _run(spark, "America/New_York", job)
    rows = _run(spark, "America/New_York", jobs[0])
    assert rows[0][-1] == dt.datetime(2024, 3, 10, 2, 30, 0)
