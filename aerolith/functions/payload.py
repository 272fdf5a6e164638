"""Weather API payloads and observation messages as column expressions.

An API reply body is a JSON object ``{location{...}, current{..., condition{...}}}``
parsed with a fixed schema (nothing is inferred). A message value is a JSON array
of readings ``{zipcode, city, temp, updatedDate}``; messages are validated whole
with Spark's VARIANT functions, so a bad message is rejected as a unit instead
of leaking partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.times import format_dashed, parse_dashed_ntz

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("tz_id", T.StringType()),
        T.StructField("localtime_epoch", T.LongType()),
        T.StructField("localtime", T.StringType()),
    ]
)

CONDITION_SCHEMA = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

_CURRENT_FLOATS = (
    "temp_c temp_f wind_mph wind_kph wind_degree pressure_mb pressure_in precip_mm "
    "precip_in humidity cloud feelslike_c feelslike_f vis_km vis_miles uv gust_mph gust_kph"
).split()

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("last_updated_epoch", T.LongType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("is_day", T.IntegerType()),
        T.StructField("condition", CONDITION_SCHEMA),
        T.StructField("wind_dir", T.StringType()),
    ]
    + [T.StructField(name, T.FloatType()) for name in _CURRENT_FLOATS]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("location", LOCATION_SCHEMA),
        T.StructField("current", CURRENT_SCHEMA),
    ]
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("zipcode", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("updatedDate", T.StringType()),
    ]
)


# A decimal number written as text.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def accept_repeated_names(spark: SparkSession) -> None:
    """Let JSON objects repeat a field name, as the format allows; the last value counts.

    Spark's VARIANT parser refuses them by default and reads this setting from the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_whole_json(text: Column) -> Column:
    """``text`` as VARIANT; null unless it is one JSON value with nothing after it.

    Spark's parser stops behind the first value, so the text is put into an array and
    followed by its own hash. Unless the hash comes out as the second of two elements,
    the text closed the array itself or held more than one value.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    values = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = (F.size(values) == 2) & (F.try_variant_get(wrapped, "$[1]", "long") == mark)
    return F.when(whole, F.get(values, F.lit(0)))


def is_json_number(value: Column) -> Column:
    """True when a VARIANT holds a JSON number; text such as ``"NaN"`` is none."""
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")


def is_json_object(body: Column) -> Column:
    """True when ``body`` is well-formed JSON whose top level is an object."""
    return F.coalesce(F.schema_of_variant(parse_whole_json(body)).startswith("OBJECT"), F.lit(False))


def parse_payload(body: Column) -> Column:
    """Struct of the payload; all fields null unless the body is a JSON object.

    A field that is absent, JSON null or of a type that does not convert is null
    on its own; the other fields of the record survive.
    """
    return F.when(is_json_object(body), F.from_json(body, PAYLOAD_SCHEMA))


# --- messages -------------------------------------------------------------


def parsed_message(value: Column) -> Column:
    """The message value as VARIANT; null when it is not well-formed JSON.

    Compute it once as a column and pass it to ``message_reject_reason`` and
    ``message_readings``, so each message is parsed a single time.
    """
    return parse_whole_json(value)


def _elements(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$", "array<variant>")


def _is_object(e: Column) -> Column:
    return F.schema_of_variant(e).startswith("OBJECT")


def _bad_temp(e: Column) -> Column:
    temp = F.variant_get(e, "$.temp", "variant")
    is_text = F.schema_of_variant(temp) == "STRING"
    return is_text & ~F.try_variant_get(e, "$.temp", "string").rlike(_NUMBER)


def message_reject_reason(value: Column, parsed: Column | None = None) -> Column:
    """Why a message value is rejected, or null when it is accepted.

    The first that applies of ``empty`` (null or only white space), ``not_json``,
    ``not_array`` (valid JSON that is not an array, JSON ``null`` included),
    ``null_element`` (an element that is null or not an object) and ``bad_temp``
    (a ``temp`` given as text that is not a number). ``[]`` is accepted.
    ``parsed`` is ``parsed_message(value)`` when already computed.
    """
    parsed = parsed_message(value) if parsed is None else parsed
    elements = _elements(parsed)
    null_element = F.exists(
        elements, lambda e: e.isNull() | F.is_variant_null(e) | ~_is_object(e)
    )
    return (
        F.when(value.isNull() | value.rlike("^\\s*$"), F.lit("empty"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(elements.isNull(), F.lit("not_array"))
        .when(null_element, F.lit("null_element"))
        .when(F.exists(elements, _bad_temp), F.lit("bad_temp"))
    )


def message_readings(parsed: Column) -> Column:
    """Array of reading structs of an accepted message (use with ``inline``),
    from ``parsed_message(value)``.

    ``temp`` may be a JSON number or numeric text; it is read as double.
    """
    return F.transform(
        _elements(parsed),
        lambda e: F.struct(
            F.try_variant_get(e, "$.zipcode", "string").alias("zipcode"),
            F.try_variant_get(e, "$.city", "string").alias("city"),
            F.try_variant_get(e, "$.temp", "double").alias("temp"),
            F.try_variant_get(e, "$.updatedDate", "string").alias("updatedDate"),
        ),
    )


def normalized_observation(zipcode: Column, city: Column, temp: Column, updated: Column) -> list[Column]:
    """Wire reading fields to observation-table columns.

    ``temperature`` is rounded half up to two places and stored as float;
    ``updated_date`` parses ``yyyy-MM-dd HH:mm:ss`` and is null when it does not.
    """
    return [
        zipcode.alias("zip_code"),
        city.alias("city"),
        F.round(temp.cast("double"), 2).cast("float").alias("temperature"),
        parse_dashed_ntz(updated).alias("updated_date"),
    ]


def reading_struct(zip_code: Column, city: Column, temperature: Column, fetched_at: Column) -> Column:
    """One message element ``{zipcode, city, temp, updatedDate}`` from an observation."""
    return F.struct(
        zip_code.alias("zipcode"),
        city.alias("city"),
        temperature.alias("temp"),
        format_dashed(fetched_at).alias("updatedDate"),
    )
