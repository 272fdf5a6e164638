"""Rules for single messages. All message texts are made up for the test, broken ones on purpose."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolith.functions.payload import is_json_object
from aerolith.functions.times import parse_dashed_ntz
from aerolith.operators.messages import (
    fetch_observations,
    first_copies,
    message_lag,
    message_reasons,
    pack_messages,
    parse_payloads,
    unpack_messages,
)


@pytest.mark.parametrize("value, reason", [
    ('[{"temp": "71.5"}]', None), ('\n[{"temp": 71}]\n', None), ("[]", None),
    ('[{"temp": "71d"}]', "bad_temp"), ('[{"temp": "NaN"}]', "bad_temp"), ('[{"temp": "71"}] x', "not_json"),
    ('[1], [2]', "not_json"), ("[]] x", "not_json"), ("[]} x", "not_json"), ("[],7] x", "not_json"), ('[{"temp": 1, "temp": 2}]', None), ('{"temp": 1}', "not_array"), ("[null]", "null_element"), ("null", "not_array"),
])
def test_reject_reasons(spark, value, reason):
    row = message_reasons(spark.createDataFrame([(value,)], "msg_value string")).first()
    assert row.reason == reason


@pytest.mark.parametrize("temp, want", [
    ("71.5", 71.5), ('"71.5"', None), ('"NaN"', None), ('"Infinity"', None), ("null", None), ("7e1", 70.0), ("true", None),
    ('1, "temp_f": 2', 2.0),
])
def test_only_json_numbers_are_temperatures(spark, temp, want):
    body = '{"location": {"name": "Kelport"}, "current": {"temp_f": %s}}' % temp
    rows = [(1, 1, "00001", dt.datetime(2024, 1, 5, 10, 11, 12), 200, body)]
    answers = spark.createDataFrame(
        rows, "request_id long, sweep_id long, zipcode string, fetched_at timestamp_ntz, status int, body string")
    assert [(r.city, r.temperature) for r in fetch_observations(answers).collect()] == [("Kelport", want)]
    assert [r.temp_f for r in parse_payloads(answers).collect()] == [want]
    assert [r.temperature for r in unpack_messages(pack_messages(answers).withColumn("msg_offset", F.lit(1))).collect()] == [want]


def test_lag_is_told_apart_by_topic_partition(spark):
    value = '[{"zipcode": "00001", "city": "Kelport", "temp": 70, "updatedDate": "2024-01-05 10:00:%s"}]'
    rows = [(1, 0, "k", value % "00", dt.datetime(2024, 1, 5, 10, 1)), (1, 1, "k", value % "30", dt.datetime(2024, 1, 5, 10, 1))]
    messages = spark.createDataFrame(
        rows, "msg_offset long, msg_partition int, msg_key string, msg_value string, msg_time timestamp_ntz")
    assert sorted(r.lag_seconds for r in message_lag(messages).collect()) == [30, 60]


def test_objects_may_follow_line_breaks_but_nothing_follows_them(spark):
    rows = spark.createDataFrame([('\n{"a": 1}',), ('{"a": 1} x',), ("[1]",), (None,)], "v string")
    assert [r[0] for r in rows.select(is_json_object(F.col("v"))).collect()] == [True, False, False, False]


def test_second_sixty_does_not_parse(spark):
    rows = spark.createDataFrame([("2024-01-05 10:11:60",), ("2024-01-05 10:11:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_dashed_ntz(F.col("t"))).collect()] == [True, False]


def test_redelivery_at_an_offset_of_another_partition_is_dropped(spark):
    rows = [(5, 0, "k", "v"), (7, 0, "other", "w"), (7, 1, "k", "v")]
    messages = spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key string, msg_value string")
    assert sorted((r.msg_offset, r.msg_partition) for r in first_copies(messages).collect()) == [(5, 0), (7, 0)]
