"""Producer and consumer steps of the observation pipeline, as DataFrame operators.

Producer side: stored API responses ``(request_id, sweep_id, zipcode, fetched_at,
status, body)`` become observation readings, keys that failed are suppressed in
later sweeps, and each sweep's readings are packed into JSON-array messages of
at most ``chunk_size`` requested keys.

Consumer side: message values are validated whole (a bad message is rejected
as a unit, with a reason) and accepted ones are unpacked into observation rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.payload import (
    PAYLOAD_SCHEMA,
    accept_repeated_names,
    is_json_number,
    message_readings,
    message_reject_reason,
    normalized_observation,
    parse_payload,
    parse_whole_json,
    parsed_message,
    reading_struct,
)
from aerolith.functions.times import epoch_millis, seconds_between, truncate_to_second
from aerolith.operators.sequence import dense_position

OK_STATUS = 200
CHUNK_SIZE = 450

PAYLOAD_FIELDS = {
    "name": "location.name",
    "region": "location.region",
    "country": "location.country",
    "lat": "location.lat",
    "lon": "location.lon",
    "tz_id": "location.tz_id",
    "localtime_epoch": "location.localtime_epoch",
    "localtime": "location.localtime",
    "last_updated_epoch": "current.last_updated_epoch",
    "last_updated": "current.last_updated",
    "temp_c": "current.temp_c",
    "temp_f": "current.temp_f",
    "is_day": "current.is_day",
    "wind_mph": "current.wind_mph",
    "wind_dir": "current.wind_dir",
    "pressure_mb": "current.pressure_mb",
    "precip_mm": "current.precip_mm",
    "humidity": "current.humidity",
    "cloud": "current.cloud",
    "feelslike_f": "current.feelslike_f",
    "vis_km": "current.vis_km",
    "uv": "current.uv",
    "gust_mph": "current.gust_mph",
    "condition_text": "current.condition.text",
    "condition_code": "current.condition.code",
}


def parse_payloads(responses: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Typed payload fields of every status-200 response, with the ``keep`` columns of the
    response.

    A field that is absent, JSON null or of another JSON type (a number where text is
    expected, or text such as ``"NaN"`` where a number is) is null; unknown fields are
    ignored. A body that is not a JSON object keeps its row with every field null.
    """
    accept_repeated_names(responses.sparkSession)
    parsed = responses.where(F.col("status") == OK_STATUS).select(
        *keep, parse_payload(F.col("body")).alias("p"), F.try_parse_json("body").alias("v")
    )
    text_paths = _string_paths(PAYLOAD_SCHEMA)

    def field(path: str):
        raw = F.variant_get("v", "$." + path, "variant")
        right_type = F.schema_of_variant(raw) == "STRING" if path in text_paths else is_json_number(raw)
        return F.when(right_type, F.col(f"p.{path}"))

    return parsed.select(
        *keep, *[field(path).alias(name) for name, path in PAYLOAD_FIELDS.items()]
    )


def _string_paths(schema: T.StructType, prefix: str = "") -> set[str]:
    paths = set()
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            paths |= _string_paths(f.dataType, prefix + f.name + ".")
        elif isinstance(f.dataType, T.StringType):
            paths.add(prefix + f.name)
    return paths


def fetch_observations(responses: DataFrame) -> DataFrame:
    """Observation rows of successful responses.

    Only status 200 with a JSON-object body gives a row. ``zip_code`` is the key
    as requested, ``city`` the location name, ``temperature`` the Fahrenheit
    reading (null unless it is a JSON number) and ``updated_date`` the fetch time cut to
    whole seconds. Each body is parsed once: a filter on the parsed value would be pushed
    down and parse it again, so rows are dropped by exploding an empty array instead.
    """
    accept_repeated_names(responses.sparkSession)
    ok = responses.where(F.col("status") == OK_STATUS)
    parsed = ok.select("request_id", "sweep_id", "zipcode", "fetched_at", parse_whole_json(F.col("body")).alias("_v"))
    name, temp = (F.try_variant_get("_v", path, "variant") for path in ("$.location.name", "$.current.temp_f"))
    reading = F.struct(
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get("_v", "$.location.name", "string")).alias("city"),
        F.when(is_json_number(temp), F.try_variant_get("_v", "$.current.temp_f", "float")).alias("temperature"),
    )
    is_object = F.schema_of_variant("_v").startswith("OBJECT")
    return parsed.select(
        "request_id", "sweep_id", "zipcode", "fetched_at", F.inline(F.when(is_object, F.array(reading)))
    ).select(
        "request_id", "sweep_id", F.col("zipcode").alias("zip_code"), "city", "temperature",
        truncate_to_second(F.col("fetched_at")).alias("updated_date"),
    )


def bans_key(status: Column) -> Column:
    """Default ban rule: any answered status other than 200 bans the key, a rate
    limit included; a call that raised (null status) is retried next sweep."""
    return status.isNotNull() & (status != OK_STATUS)


def first_failures(responses: DataFrame, banned: Callable[[Column], Column] = bans_key) -> DataFrame:
    """``zipcode, first_failed_sweep``: the first sweep where a key got a status
    that ``banned`` rejects."""
    failed = responses.where(F.coalesce(banned(F.col("status")), F.lit(False)))
    return failed.groupBy("zipcode").agg(F.min("sweep_id").alias("first_failed_sweep"))


def suppressed_keys(sweeps: DataFrame, failures: DataFrame) -> DataFrame:
    """Per sweep of ``sweeps`` (sweep_id), every key that failed in a strictly earlier one,
    by ``failures`` (zipcode, first_failed_sweep).

    Sweeps are numbered densely in ``sweep_id`` order; each failed key then
    expands to the sweep numbers after its first failure, and an equi-join maps
    the numbers back to sweep ids. The work is proportional to the output, with
    no range or nested-loop join. The last sweep number is a single scalar.
    """
    numbered = dense_position(sweeps.select("sweep_id").distinct(), [], "sweep_id", "_seq")
    last = numbered.agg(F.max("_seq")).first()[0]
    firsts = failures.join(numbered.toDF("first_failed_sweep", "_first"), "first_failed_sweep")
    spread = firsts.where(F.col("_first") < F.lit(last)).select(
        "zipcode",
        "first_failed_sweep",
        F.explode(F.sequence(F.col("_first") + 1, F.lit(last))).alias("_seq"),
    )
    return spread.join(numbered, "_seq").select("sweep_id", "zipcode", "first_failed_sweep")


def failed_key_suppression(responses: DataFrame, banned: Callable[[Column], Column] = bans_key) -> DataFrame:
    """Per sweep of the stored responses, every key that failed in a strictly earlier one."""
    return suppressed_keys(responses, first_failures(responses, banned))


def replayed_requests(responses: DataFrame, keys: DataFrame, banned: Callable[[Column], Column] = bans_key) -> DataFrame:
    """The stored responses that sweeps over the listed ``keys`` (zipcode) would get.

    A sweep asks for each listed key once, whose first stored response answers it, and
    skips keys that failed in an earlier sweep.
    """
    asked = responses.join(keys.select("zipcode").distinct(), "zipcode", "left_semi")
    once = asked.groupBy("sweep_id", "zipcode").agg(F.min("request_id").alias("request_id"))
    answers = asked.join(once, ["sweep_id", "zipcode", "request_id"], "left_semi").dropDuplicates(["sweep_id", "zipcode"])
    allowed = answers.join(first_failures(responses, banned), "zipcode", "left")
    return allowed.where("first_failed_sweep is null or sweep_id <= first_failed_sweep").drop("first_failed_sweep")


def request_chunks(responses: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """``request_id, sweep_id, chunk_no``: requests numbered from 0 in
    ``request_id`` order within each sweep, cut into chunks of ``chunk_size``."""
    numbered = dense_position(responses.select("request_id", "sweep_id"), ["sweep_id"], "request_id", "_seq")
    return numbered.select(
        "request_id", "sweep_id", F.floor(F.col("_seq") / chunk_size).cast("long").alias("chunk_no")
    )


def pack_messages(responses: DataFrame, chunk_size: int = CHUNK_SIZE, requests: DataFrame | None = None) -> DataFrame:
    """One message per ``(sweep_id, chunk_no)`` holding at least one reading.

    Chunks are cut from ``requests`` (request_id, sweep_id), which may hold requests
    that were not sent; by default from the responses themselves.

    ``msg_value`` is a JSON array of ``{zipcode, city, temp, updatedDate}`` in
    request order; ``msg_key`` is the latest fetch time of the chunk in epoch
    milliseconds. A chunk list is bounded by ``chunk_size``.
    """
    readings = fetch_observations(responses).join(
        request_chunks(responses if requests is None else requests, chunk_size).drop("sweep_id"), "request_id"
    )
    element = F.struct(
        F.col("request_id"),
        reading_struct(F.col("zip_code"), F.col("city"), F.col("temperature"), F.col("updated_date")).alias("r"),
    )
    grouped = readings.groupBy("sweep_id", "chunk_no").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sort_array(F.collect_list(element)).alias("_items"),
        F.max("updated_date").alias("_latest"),
    )
    return grouped.select(
        "sweep_id",
        "chunk_no",
        "n_readings",
        F.to_json(F.transform("_items", lambda x: x["r"])).alias("msg_value"),
        epoch_millis(F.col("_latest")).cast("string").alias("msg_key"),
    )


def _decoded(messages: DataFrame) -> DataFrame:
    """Messages with ``_reason`` and ``_items``, each value parsed once."""
    accept_repeated_names(messages.sparkSession)
    parsed = messages.withColumn("_parsed", parsed_message(F.col("msg_value")))
    return parsed.withColumns(
        {
            "_reason": message_reject_reason(F.col("msg_value"), F.col("_parsed")),
            "_items": message_readings(F.col("_parsed")),
        }
    ).drop("_parsed")


def _accepted_items():
    # No Filter here: a pushed-down filter would re-inline the parse; an empty
    # array for a rejected message yields no rows instead.
    return F.when(F.col("_reason").isNull(), F.col("_items"))


def message_reasons(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Messages with a ``reason`` column, null for accepted messages."""
    accept_repeated_names(messages.sparkSession)
    return messages.withColumn("reason", message_reject_reason(F.col(value_col)))


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages with the first reason that applies.

    The reason is exploded from a one-element array rather than filtered on, so
    each message is parsed once (see ``_accepted_items``).
    """
    decoded = _decoded(messages)
    reason = F.explode(F.when(F.col("_reason").isNotNull(), F.array(F.col("_reason"))))
    return decoded.select("msg_offset", "msg_key", "msg_value", reason.alias("reason"))


def unpack_messages(messages: DataFrame, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Observation rows of accepted messages, one per array element, with the ``keep``
    columns of the message.

    Rejected messages give nothing; ``[]`` gives no rows; repeated deliveries
    are all unpacked.
    """
    items = _decoded(messages).select(*keep, F.inline(_accepted_items()))
    return items.select(
        *keep,
        *normalized_observation(F.col("zipcode"), F.col("city"), F.col("temp"), F.col("updatedDate")),
    )


def value_digest(value: Column) -> Column:
    """SHA-256 of a message value (null values share one digest): a 32-byte
    stand-in for the value when grouping copies of a message."""
    return F.sha2(F.coalesce(value, F.lit("\u0000null")), 256)


def first_copies(messages: DataFrame) -> DataFrame:
    """Only the first delivery (smallest offset, then partition) of each ``(msg_key, msg_value)``;
    null keys equal each other. Copies are grouped on the value's digest, so the
    shuffle carries 32 bytes per message instead of the message text."""
    place = F.struct("msg_offset", "msg_partition").alias("_place")
    digests = messages.select(place, "msg_key", value_digest(F.col("msg_value")).alias("_digest"))
    firsts = digests.groupBy("msg_key", "_digest").agg(F.min("_place").alias("_place"))
    return messages.join(firsts.select("_place.*"), ["msg_offset", "msg_partition"], "left_semi")


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Wire readings ``(zipcode, city, temp, updatedDate)`` as observation rows:
    renamed, temperature rounded to two places, timestamp text parsed."""
    return readings.select(
        *normalized_observation(F.col("zipcode"), F.col("city"), F.col("temp"), F.col("updatedDate"))
    )


def raw_readings(messages: DataFrame) -> DataFrame:
    """Readings of accepted messages as sent, before any renaming or parsing."""
    return _decoded(messages).select(F.inline(_accepted_items()))


def sweep_health(responses: DataFrame) -> DataFrame:
    """Per sweep: requests, and how many got 200, a 4xx, a 5xx or raised, with the
    share answered 200; to watch the producer's health over time."""
    status = F.col("status")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = responses.groupBy("sweep_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        count_if(status == OK_STATUS).alias("n_ok"),
        count_if(status.between(400, 499)).alias("n_client_error"),
        count_if(status.between(500, 599)).alias("n_server_error"),
        count_if(status.isNull()).alias("n_raised"),
    )
    return agg.withColumn("ok_share", F.col("n_ok") / F.col("n_requests"))


def message_lag(messages: DataFrame) -> DataFrame:
    """Per accepted message with readings: its publication time, the newest
    reading time it carries and the lag between them in whole seconds (rounded
    down; negative when a reading is dated after its message). Offsets repeat from one
    topic partition to the next, so a message is known by both."""
    place = ["msg_offset", "msg_partition", "msg_time"]
    timed = unpack_messages(messages, place).groupBy(*place).agg(F.max("updated_date").alias("newest_reading"))
    lag = seconds_between(F.col("newest_reading"), F.col("msg_time"))
    return timed.select("msg_offset", "msg_time", "newest_reading", lag.alias("lag_seconds"))


def normalized_zip(zipcode: Column) -> Column:
    """A raw key as a five-digit ZIP: surrounding white space trimmed, a ZIP+4
    suffix cut, three or four digits padded with the leading zeros a spreadsheet
    drops; null for anything else."""
    key = F.regexp_replace(zipcode, "^\\s+|\\s+$", "")
    return (
        F.when(key.rlike("^[0-9]{5}(-[0-9]{4})?$"), F.substring(key, 1, 5))
        .when(key.rlike("^[0-9]{3,4}$"), F.lpad(key, 5, "0"))
    )


def key_hygiene(keys: DataFrame) -> DataFrame:
    """Per distinct raw key of a key list: its normalised ZIP and how many list
    lines hold it, to clean the list before polling."""
    return keys.groupBy("zipcode").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "zipcode", normalized_zip(F.col("zipcode")).alias("normalized"), "n_lines"
    )
