"""A consumer that joins a running topic, and hourly readings kept from a stream.
All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from aerolith.session import run_dir
from aerolith.streaming.ingest import hourly_weather, ingest_messages
from aerolith.streaming.silence import silent_area_alerts


def message(offset, partition, *readings, at="2024-01-05 12:30:00"):
    items = ", ".join('{"zipcode": "%s", "city": "Kelport", "temp": %s, "updatedDate": "%s"}' % r for r in readings)
    return offset, partition, None, f"[{items}]", dt.datetime.fromisoformat(at)


def landed(table):
    return sorted(r.temperature for r in table.collect())


def test_unknown_start_is_refused(spark):
    with pytest.raises(ValueError):
        ingest_messages(spark, run_dir(spark, "t/none"), "live_none", "x", run_dir(spark, "t/none_cp"), start="newest")
