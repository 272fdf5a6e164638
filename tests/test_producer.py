"""The live producer with an in-process fake API (no network)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from aerolith.sources.http import fetch_each


def fake_get(zipcode: str):
    """Made-up API: 400 for 00003, an exception for 00004, a reading otherwise."""
    if zipcode == "00003":
        return 400, '{"error": "unknown"}'
    if zipcode == "00004":
        raise TimeoutError("no reply")
    payload = {"location": {"name": "Town " + zipcode}, "current": {"temp_f": float(int(zipcode))}}
    return 200, json.dumps(payload)


def fixed_clock():
    return dt.datetime(2024, 1, 5, 10, 11, 12, 999)


def test_fetch_each_turns_exceptions_into_null_status(spark):
    requests = spark.createDataFrame([(1, "00001"), (1, "00004")], "sweep_id long, zipcode string")
    got = {r.zipcode: (r.status, r.body is None, r.fetched_at) for r in fetch_each(requests, fake_get, 2, fixed_clock).collect()}
    stamp = dt.datetime(2024, 1, 5, 10, 11, 12)
    assert got == {"00001": (200, False, stamp), "00004": (None, True, stamp)}


def answers(spark, *rows):
    """Made-up stored replies: (request_id, zipcode, status), a reading wherever the status is 200."""
    body = '{"location": {"name": "Kelport"}, "current": {"temp_f": 70.5}}'
    return spark.createDataFrame(
        [(i, z, dt.datetime(2024, 1, 5, 10, 0, 0), s, body) for i, z, s in rows],
        "request_id long, zipcode string, fetched_at timestamp_ntz, status int, body string")


class Stopped(Exception):
    pass


def stop_before(*args):
    raise Stopped
