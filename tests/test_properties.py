"""Property tests: message validation against a brute-force classifier, and
results that do not depend on how the input is partitioned."""

from __future__ import annotations

import json
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolith.operators import messages as msg
from aerolith.operators import weather as wx

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-1000, 1000),
    st.floats(-1e3, 1e3, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from(["12.5", "n/a", "", " 7", "abc", "1e2"]),
)
readings = st.fixed_dictionaries(
    {},
    optional={"zipcode": st.sampled_from(["30417", "07731"]), "city": st.sampled_from(["Kel", None]),
              "temp": scalars, "updatedDate": st.sampled_from(["2024-01-02 03:04:05", "bad"])},
)
elements = st.one_of(readings, st.none(), st.integers(0, 3), st.lists(st.integers(0, 2), max_size=2))
documents = st.one_of(st.lists(elements, max_size=4), readings, st.none(), st.integers(0, 9))


@st.composite
def message_texts(draw):
    text = json.dumps(draw(documents))
    cut = draw(st.integers(0, 3))
    if cut == 1 and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]  # truncated, made-up broken message
    elif cut == 2:
        text = draw(st.sampled_from(["", "   ", "\t"]))
    return text


def is_number_text(text: str) -> bool:
    try:
        value = float(text.strip())
    except ValueError:
        return False
    return not math.isnan(value) and not math.isinf(value) or text.strip().lower() in ("nan", "infinity", "-infinity")


def brute_reason(text):
    if text is None or text.strip() == "":
        return "empty"
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(doc, list):
        return "not_array"
    if any(not isinstance(e, dict) for e in doc):
        return "null_element"
    if any(isinstance(e.get("temp"), str) and not is_number_text(e["temp"]) for e in doc):
        return "bad_temp"
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message_texts(), min_size=1, max_size=12))
def test_reject_reasons_match_brute_force(spark, texts):
    df = spark.createDataFrame([(i, "k", t) for i, t in enumerate(texts)], "msg_offset long, msg_key string, msg_value string")
    got = {r.msg_offset: r.reason for r in msg.message_reasons(df).collect()}
    assert got == {i: brute_reason(t) for i, t in enumerate(texts)}


def test_reports_do_not_depend_on_partitioning(spark, tables):
    obs = spark.read.parquet(f"{tables}/weather_obs.parquet")
    for report in (wx.latest_area_temperature, wx.observation_quality_report, wx.area_daily_summary):
        base = Counter(tuple(r) for r in report(obs).collect())
        for parts in (1, 7):
            assert Counter(tuple(r) for r in report(obs.repartition(parts)).collect()) == base


WHITESPACE = " \t\n\x0b\f\r"
line_text = st.text(
    alphabet=st.sampled_from(list("ab,.É😀") + list(WHITESPACE) + [" ", " ", "\x1c"]), max_size=12
)


def brute_whitespace_tokens(line):
    trimmed = line.rstrip(WHITESPACE)
    if trimmed == "" and line != "":
        return []
    out, cur = [], ""
    i = 0
    while i < len(trimmed):
        if trimmed[i] in WHITESPACE:
            out.append(cur)
            cur = ""
            while i < len(trimmed) and trimmed[i] in WHITESPACE:
                i += 1
            continue
        cur += trimmed[i]
        i += 1
    out.append(cur)
    return out


def brute_space_tokens(line):
    return [p for p in line.split(" ") if any(ord(c) > 0x20 for c in p)]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_text, min_size=1, max_size=15))
def test_tokenisers_match_brute_force(spark, lines):
    from pyspark.sql import functions as F

    from aerolith.functions import text as tx

    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i long, line string")
    got = df.select("i", tx.whitespace_tokens(F.col("line")).alias("w"), tx.space_tokens(F.col("line")).alias("s"))
    rows = {r.i: (r.w, r.s) for r in got.collect()}
    for i, line in enumerate(lines):
        assert rows[i] == (brute_whitespace_tokens(line), brute_space_tokens(line)), repr(line)
