"""Time-zone-free timestamp parsing and literals.

Observation and station times carry no zone, so they are parsed into
``TIMESTAMP_NTZ`` from their digit fields with ``try_make_timestamp_ntz``. That
is independent of the session time zone and yields null (never an error under
ANSI mode) for text that is not a real calendar time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, digits only, nothing before or after.
_DASHED = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
# yyyyMMddHHmm, as in fixed-width station records.
_COMPACT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})$"


def _fields(text: Column, pattern: str, count: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, count + 1)]


def parse_dashed_ntz(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into TIMESTAMP_NTZ; null when it does not parse."""
    ok = text.rlike(_DASHED) & ~text.contains("\n")
    y, mo, d, h, mi, s = _fields(text, _DASHED, 6)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_compact_ntz(text: Column) -> Column:
    """Parse ``yyyyMMddHHmm`` into TIMESTAMP_NTZ; null when it does not parse."""
    ok = text.rlike(_COMPACT) & ~text.contains("\n")
    y, mo, d, h, mi = _fields(text, _COMPACT, 5)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, F.lit(0)))


def format_dashed(ts: Column) -> Column:
    """Render a TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss`` from its fields, so the
    text never passes through the session time zone."""
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts),
    )
    return F.when(ts.isNotNull(), text)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons against NTZ columns push down to Parquet."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def as_date(value: str | dt.date | None) -> dt.date:
    """Accept ``YYYY-MM-DD`` text or a date; ``None`` means today (the wall clock)."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def lookback_start(as_of: str | dt.date | None, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``: the first instant a lookback keeps."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return dt.datetime.combine(start, dt.time())


def truncate_to_second(ts: Column) -> Column:
    """A TIMESTAMP_NTZ cut to whole seconds, computed from its fields (no zone involved)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def truncate_to_hour(ts: Column) -> Column:
    """A TIMESTAMP_NTZ cut to the full hour, computed from its fields."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, read as wall-clock time."""
    return F.timestamp_diff("MILLISECOND", ntz_literal(dt.datetime(1970, 1, 1)), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (rounded down), as wall-clock time."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)).cast("long")
