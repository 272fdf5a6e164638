"""Events in application log lines: ``yyyy-MM-dd HH:mm:ss LEVEL NODE``, then free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.times import parse_dashed_ntz

_EVENT = r"^([0-9-]{10} [0-9:]{8}) ([A-Z]+) ([^ \t\n\x0B\f\r]+)(?: |\z)"


def parse_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``event_at, level, node`` to log lines; ``event_at`` is null for lines that are no
    event, because they look different or their time doesn't exist."""
    part = lambda i: F.regexp_extract(line_col, _EVENT, i)
    return lines.withColumns({"event_at": parse_dashed_ntz(part(1)), "level": part(2), "node": part(3)})


def node_log_report(events: DataFrame) -> DataFrame:
    """Events, errors and warnings per ``node`` and ``day``, with the time of the last error."""
    error = F.col("level") == "ERROR"
    return events.where("event_at is not null").groupBy("node", F.col("event_at").cast("date").alias("day")).agg(
        F.count("*").alias("n_events"), F.count_if(error).alias("n_errors"),
        F.count_if(F.col("level") == "WARN").alias("n_warnings"), F.max(F.when(error, F.col("event_at"))).alias("last_error_at"),
    )
