"""Browsing sessions from page visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.times import ntz_literal

SESSION_GAP = dt.timedelta(minutes=30)


def visit_sessions(visits: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Sessions of ``visits`` (user_id, page, visited_at): a visit more than ``gap`` after the
    one before it starts a new one.

    One row per session: ``user_id, session_no`` (1, 2, ... in time order), ``started_at,
    ended_at, n_visits, entry_page, exit_page``. Visits at the same time are ordered by
    page; repeated rows count. Visits without a member or a time are left out.

    Visits within one slot of ``gap`` length always belong together, so they are summed
    up per slot first. Only slots are then put in order, and a member with very many
    visits has at most one per ``gap``.
    """
    microseconds = gap // dt.timedelta(microseconds=1)
    since = F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), F.col("visited_at"))
    slots = visits.where("user_id is not null and visited_at is not null").groupBy(
        "user_id", F.floor(since / F.lit(microseconds)).alias("slot")
    ).agg(
        F.min(F.struct("visited_at", "page")).alias("first"), F.max(F.struct("visited_at", "page")).alias("last"),
        F.count("*").alias("n"),
    )
    order = Window.partitionBy("user_id").orderBy("slot")
    waited = F.timestamp_diff("MICROSECOND", F.lag("last.visited_at").over(order), F.col("first.visited_at"))
    starts = F.when(waited.isNull() | (waited > microseconds), 1).otherwise(0)
    numbered = slots.withColumn("starts", starts).withColumn("session_no", F.sum("starts").over(order))
    sessions = numbered.groupBy("user_id", "session_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_visits")
    )
    return sessions.select(
        "user_id", "session_no", F.col("first.visited_at").alias("started_at"), F.col("last.visited_at").alias("ended_at"),
        "n_visits", F.col("first.page").alias("entry_page"), F.col("last.page").alias("exit_page"),
    )
