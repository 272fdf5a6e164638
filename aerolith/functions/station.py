"""Decoding of fixed-width weather station records.

Layout, 1-based character positions:

* 5-10 USAF id, 11-15 WBAN id; the station id is ``USAF-WBAN``
* 16-27 observation time ``yyyyMMddHHmm`` (16-19 is the year)
* 88 sign, 89-92 four digits: temperature in tenths of a degree
* 93 quality code

A record needs 93 characters; anything after that is ignored. Everything is a
projection over the raw line, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.times import parse_compact_ntz

RECORD_LENGTH = 93
# Raw tenths value that marks a missing reading.
MISSING_RAW = 9999
# Quality codes that mark a trustworthy reading.
VALID_QUALITY = (0, 1, 4, 5, 9)


def _when_long(line: Column, value: Column) -> Column:
    return F.when(F.length(line) >= RECORD_LENGTH, value)


def decode_columns(line: Column) -> dict[str, Column]:
    """Column expressions for every decoded field of a station line."""
    usaf = F.substring(line, 5, 6)
    wban = F.substring(line, 11, 5)
    sign = F.substring(line, 88, 1)
    raw = F.substring(line, 88, 5).try_cast("int")
    signed = sign.isin("+", "-")
    short = F.length(line) < RECORD_LENGTH
    return {
        "station_id": _when_long(line, F.concat_ws("-", usaf, wban)),
        "observed_at": _when_long(line, parse_compact_ntz(F.substring(line, 16, 12))),
        "year": _when_long(line, F.substring(line, 16, 4).try_cast("int")),
        "raw": _when_long(line, raw),
        "temperature": _when_long(line, F.when(signed, raw / F.lit(10.0))),
        "quality": _when_long(line, F.substring(line, 93, 1).try_cast("int")),
        "malformed": short | ~signed,
        "missing": _when_long(line, raw == MISSING_RAW),
    }


def decode_station_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add decoded fields to a DataFrame of raw station lines.

    Adds ``station_id, observed_at, year, raw, temperature, quality, malformed,
    missing``. ``raw`` is the signed tenths integer; ``temperature`` is
    ``raw / 10`` and is null when the sign character is not ``+`` or ``-``.
    A missing reading (raw 9999) keeps its 999.9 temperature and is flagged.
    Lines shorter than 93 characters decode to nulls and are flagged malformed.
    """
    return lines.withColumns(decode_columns(F.col(line_col)))


def is_valid_reading() -> Column:
    """Signed, not missing and of an accepted quality code."""
    return (
        ~F.col("malformed")
        & ~F.coalesce(F.col("missing"), F.lit(False))
        & F.col("quality").isin(*VALID_QUALITY)
    )
