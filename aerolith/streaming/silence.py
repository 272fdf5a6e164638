"""ZIP codes that stop reporting, watched over the message stream.

What is kept of a ZIP are its spells: stretches of time in which no two neighbouring
readings lie too far apart. A late reading may lengthen, join or add spells, so the
silences between them are always those of all readings so far, in whatever order and
batches they came. There are far fewer spells than readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.times import ntz_literal
from aerolith.operators.messages import unpack_messages
from aerolith.streaming import batches as bt
from aerolith.streaming.transport import message_stream

SPELLS = "zip_code string, first timestamp_ntz, last timestamp_ntz"
CLOCK = "latest timestamp_ntz"


def join_spells(spells: DataFrame, max_silence: dt.timedelta) -> DataFrame:
    """Join spells (zip_code, first, last) that overlap or lie at most ``max_silence`` apart."""
    order = Window.partitionBy("zip_code").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= before + F.lit(max_silence), 0).otherwise(1)
    numbered = spells.withColumn("starts", starts).withColumn("no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("zip_code", "no").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("no")


def spells_of(readings: DataFrame, max_silence: dt.timedelta) -> DataFrame:
    """The spells of readings (zip_code, updated_date). Readings within one slot of
    ``max_silence`` length belong together, so they are summed up per slot first."""
    since = F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), F.col("updated_date"))
    slot = F.floor(since / F.lit(max_silence // dt.timedelta(microseconds=1))).alias("slot")
    known = readings.where("zip_code is not null and updated_date is not null")
    return known.groupBy("zip_code", slot).agg(F.min("updated_date").alias("first"), F.max("updated_date").alias("last")).drop("slot")


def silences(spells: DataFrame, now: dt.datetime | None, max_silence: dt.timedelta) -> DataFrame:
    """``zip_code, silent_from, silent_until`` between spells, and after a ZIP's last spell if
    that ended more than ``max_silence`` before ``now``; such a silence has no end yet."""
    following = F.lead("first").over(Window.partitionBy("zip_code").orderBy("first"))
    ended = spells.select("zip_code", F.col("last").alias("silent_from"), following.alias("silent_until"))
    waiting = F.col("silent_from") + F.lit(max_silence) < F.lit(now).cast("timestamp_ntz")
    return ended.where(F.col("silent_until").isNotNull() | waiting)


def silent_area_alerts(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    max_silence: dt.timedelta = dt.timedelta(days=1),
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """All silences of more than ``max_silence`` in the message stream so far, lasting ones
    included. "Now" is the latest publication time of any message, rejected ones too.

    Each micro-batch joins its spells to those of the batch before and writes them in
    full, so a restart goes on from there and a batch that is run again changes nothing.
    """
    spells_root, clock_root = f"{out_root}/spells", f"{out_root}/clock"

    def watch(batch: DataFrame, batch_id: int) -> None:
        _, known = bt.snapshot_before(spark, spells_root, batch_id, SPELLS)
        new = spells_of(unpack_messages(batch), max_silence)
        bt.write_batch(join_spells(known.unionByName(new), max_silence), spells_root, batch_id)
        _, clock = bt.snapshot_before(spark, clock_root, batch_id, CLOCK)
        seen = clock.unionByName(batch.select(F.col("msg_time").alias("latest")))
        bt.write_batch(seen.agg(F.max("latest").alias("latest")), clock_root, batch_id)

    bt.start(message_stream(spark, source, kafka_servers, files_per_batch).writeStream.foreachBatch(watch), checkpoint, available_now)
    now = bt.snapshot_before(spark, clock_root, None, CLOCK)[1].first()
    return silences(bt.snapshot_before(spark, spells_root, None, SPELLS)[1], now and now.latest, max_silence)
