"""Payload parsing, message validation and the pack/unpack round trip."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from aerolith.operators import messages as msg

# Made-up message values covering each rejection rule.
VALUES = [
    (1, None, "empty"), (2, "   ", "empty"), (3, '[{"zipcode": "1"', "not_json"), (4, "null", "not_array"),
    (5, '{"zipcode": "1"}', "not_array"), (6, "[null]", "null_element"), (7, "[1]", "null_element"),
    (8, '[{"zipcode": "1", "temp": "n/a"}]', "bad_temp"), (9, "[]", None),
    (10, '[{"zipcode": "02134", "city": "O\'Hare \\"X\\"", "temp": "71.256", "updatedDate": "2024-01-05 10:11:12"}]', None),
    (11, '[{"zipcode": "1", "temp": 70, "updatedDate": "2024-13-05 10:11:12"}, {"zipcode": "2"}]', None),
]


def messages_df(spark):
    rows = [(o, "k", v) for o, v, _ in VALUES]
    return spark.createDataFrame(rows, "msg_offset long, msg_key string, msg_value string")


def test_reject_reasons(spark):
    got = {r.msg_offset: r.reason for r in msg.message_reasons(messages_df(spark)).collect()}
    assert got == {o: reason for o, _, reason in VALUES}


def test_unpack_accepted_only(spark):
    rows = sorted(msg.unpack_messages(messages_df(spark)).collect(), key=lambda r: (r.msg_offset, r.zip_code))
    assert [r.msg_offset for r in rows] == [10, 11, 11]
    first = rows[0]
    assert first.zip_code == "02134" and first.city == "O'Hare \"X\""
    assert abs(first.temperature - 71.26) < 1e-4
    assert first.updated_date == dt.datetime(2024, 1, 5, 10, 11, 12)
    assert rows[1].updated_date is None and rows[1].temperature == 70.0
    assert rows[2].temperature is None


def body(zipcode, temp):
    return json.dumps({"location": {"name": f"City {zipcode}"}, "current": {"temp_f": temp}})


def responses_df(spark, n_keys=7):
    rows = []
    for sweep in (1, 2):
        for i in range(n_keys):
            rid = sweep * 100 + i
            status = 400 if i == 3 else (None if i == 4 else 200)
            text = body(f"{i:05d}", 60.0 + i) if status == 200 else None
            if i == 5:
                text = "<html>oops</html>"
            rows.append((rid, sweep, f"{i:05d}", dt.datetime(2024, 1, sweep, 0, 0, i), status, text))
    return spark.createDataFrame(
        rows, "request_id long, sweep_id long, zipcode string, fetched_at timestamp_ntz, status int, body string"
    )


def test_fetch_observations_keeps_only_parsed_200(spark):
    got = msg.fetch_observations(responses_df(spark)).collect()
    assert sorted({r.zip_code for r in got}) == ["00000", "00001", "00002", "00006"]
    assert all(r.city == f"City {r.zip_code}" for r in got)


def test_failed_keys_are_banned_from_the_next_sweep_on(spark):
    got = [(r.sweep_id, r.zipcode, r.first_failed_sweep) for r in msg.failed_key_suppression(responses_df(spark)).collect()]
    assert got == [(2, "00003", 1)]


def test_pack_then_unpack_gives_the_readings_back(spark):
    responses = responses_df(spark)
    packed = msg.pack_messages(responses, chunk_size=3)
    assert {(r.sweep_id, r.chunk_no, r.n_readings) for r in packed.collect()} == {
        (1, 0, 3), (1, 2, 1), (2, 0, 3), (2, 2, 1)}
    as_topic = packed.withColumn("msg_offset", F.monotonically_increasing_id())
    back = msg.unpack_messages(as_topic).select("zip_code", "city", "temperature", "updated_date")
    direct = msg.fetch_observations(responses).select("zip_code", "city", "temperature", "updated_date")
    assert sorted(back.collect()) == sorted(direct.collect())


def test_first_copies_keep_smallest_offset_and_null_keys_match(spark):
    rows = [(1, None, "[]"), (2, None, "[]"), (3, "a", "[]"), (4, "a", "[1]")]
    df = spark.createDataFrame(rows, "msg_offset long, msg_key string, msg_value string")
    assert sorted(r.msg_offset for r in msg.first_copies(df.withColumn("msg_partition", F.lit(0))).collect()) == [1, 3, 4]


def test_payload_fields_of_the_wrong_json_type_are_null(spark):
    bodies = [
        '{"location": {"name": 123, "lat": "25.5", "localtime_epoch": 1.5}, '
        '"current": {"temp_f": "71.2", "is_day": true, "condition": {"code": "1000", "text": ["x"]}, "wind_dir": {"a": 1}}}',
        '[{"location": {"name": "x"}}]',
        '{"location": {"name": "Peñasco \\"Vale\\"", "lat": 25}, "current": {"temp_f": 71, "humidity": 45, "extra": 1}}',
    ]
    rows = [(i, 1, "z", None, 200, b) for i, b in enumerate(bodies)] + [(9, 1, "z", None, 503, bodies[2])]
    df = spark.createDataFrame(
        rows, "request_id long, sweep_id long, zipcode string, fetched_at timestamp_ntz, status int, body string")
    got = {r.request_id: {k: v for k, v in r.asDict().items() if v is not None} for r in msg.parse_payloads(df).collect()}
    assert got[0] == {"request_id": 0}
    assert got[1] == {"request_id": 1}
    assert got[2] == {"request_id": 2, "name": 'Peñasco "Vale"', "lat": 25.0, "temp_f": 71.0, "humidity": 45.0}
    assert 9 not in got


def test_ban_rule_is_a_parameter(spark):
    got = msg.failed_key_suppression(responses_df(spark), lambda status: status.between(400, 499)).collect()
    assert [(r.sweep_id, r.zipcode) for r in got] == [(2, "00003")]
    never = msg.failed_key_suppression(responses_df(spark), lambda status: status == 999).collect()
    assert never == []


def test_zip_normalisation(spark):
    # Made-up raw list entries in the dirty forms a key list holds.
    rows = [("02134",), (" 02134",), ("2134",), ("12345-6789",), ("",), ("123",), ("12",), ("ABCDE",), ("02134 ",)]
    keys = spark.createDataFrame(rows, "zipcode string")
    got = {r.zipcode: (r.normalized, r.n_lines) for r in msg.key_hygiene(keys).collect()}
    assert got == {
        "02134": ("02134", 1), " 02134": ("02134", 1), "2134": ("02134", 1), "12345-6789": ("12345", 1),
        "": (None, 1), "123": ("00123", 1), "12": (None, 1), "ABCDE": (None, 1), "02134 ": ("02134", 1),
    }
