"""Producer jobs over the stored tables obey their laws."""

from __future__ import annotations

import os

from aerolith.operators import messages as msg


def test_a_sweep_asks_for_each_listed_key_once_until_it_fails(spark):
    rows = [
        (1, 1, "10001", 200), (2, 1, "10001", 200), (3, 1, "10002", 404), (4, 1, "10003", None), (5, 1, "99999", 200),
        (6, 2, "10001", 200), (6, 2, "10001", 200), (7, 2, "10002", 200), (8, 2, "10003", 200), (9, 2, None, 200),
    ]
    responses = spark.createDataFrame(rows, "request_id long, sweep_id long, zipcode string, status int")
    keys = spark.createDataFrame([("10001",), ("10001",), ("10002",), ("10003",), (None,)], "zipcode string")
    got = sorted(r.request_id for r in msg.replayed_requests(responses, keys).collect())
    assert got == [1, 3, 4, 6, 8]
