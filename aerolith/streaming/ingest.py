"""The consumer: message topic to observation table, and running views of it.

All jobs read the topic with ``aerolith.streaming.transport.message_stream``
and decode messages with ``aerolith.operators.messages`` (a bad message is
rejected whole). Each keeps its progress in a checkpoint, so a restart neither
loses nor repeats messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.times import truncate_to_hour
from aerolith.operators.messages import unpack_messages, value_digest
from aerolith.streaming import batches as bt
from aerolith.streaming.transport import message_stream

OBSERVATION_COLUMNS = "msg_offset long, zip_code string, city string, temperature float, updated_date timestamp_ntz"


def ingest_messages(
    spark: SparkSession,
    source: str,
    table: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    available_now: bool = True,
    processing_time: str = "250 milliseconds",
    start: str = "earliest",
) -> DataFrame:
    """Decode each message and append its rows to a Parquet observation table.

    ``start`` says where the first start begins: with all messages of the topic
    ("earliest") or with those published from then on ("latest"). A restart ignores it
    and goes on after the last message handled.

    The table is created at ``table_path`` if absent. The file sink commits each
    micro-batch once through its own log, so a restart from the checkpoint adds
    no duplicates. The table is partitioned by ``day``, so that reports skip other days
    and a micro-batch without rows leaves no file. Redelivered messages are
    ingested again (see ``ingest_first_copies``). The stream must be the table's
    only writer: an existing table stored somewhere other than ``table_path`` is
    refused, since its commit log would silently skip this stream's batches.
    Returns the table's observation columns.
    """
    _check_table_location(spark, table, table_path)
    rows = unpack_messages(message_stream(spark, source, kafka_servers, files_per_batch, start, checkpoint))
    writer = (
        rows.withColumn("day", F.col("updated_date").cast("date"))
        .writeStream.format("parquet")
        .partitionBy("day")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    if available_now:
        query = writer.trigger(availableNow=True).toTable(table)
        query.awaitTermination()
    else:
        writer.trigger(processingTime=processing_time).toTable(table)
    return spark.table(table).drop("day")


def _check_table_location(spark: SparkSession, table: str, table_path: str) -> None:
    if not spark.catalog.tableExists(table):
        return
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{table}`").where(F.col("col_name") == "Location").collect()
    stored = rows[0].data_type if rows else ""

    def bare(path: str) -> str:
        return path.split(":", 1)[1] if path.startswith("file:") else path

    if bare(stored).rstrip("/") != bare(table_path).rstrip("/"):
        raise ValueError(f"table {table} already exists at {stored}, not at {table_path}")


def ingest_first_copies(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Ingest that lands each distinct ``(msg_key, msg_value)`` once.

    Per micro-batch, the first copy (smallest offset) of every message not seen
    in an earlier batch is decoded, and its rows go to ``<out_root>/rows``, a folder per
    batch that a rerun replaces. Which messages were seen is kept by key and digest in
    the checkpoint's state store. Offsets repeat across partitions, so the partition
    decides between equal ones.
    """
    rows_root = f"{out_root}/rows"

    def land(batch: DataFrame, batch_id: int) -> None:
        bt.write_batch(unpack_messages(batch), rows_root, batch_id)

    stream = message_stream(spark, source, kafka_servers, files_per_batch)
    hashed = stream.withColumn("value_hash", value_digest(F.col("msg_value")))
    firsts = bt.first_of_each(hashed, ["msg_key", "value_hash"], ["msg_offset", "msg_partition"])
    bt.start(firsts.writeStream.outputMode("append").foreachBatch(land), checkpoint, available_now)
    return bt.read_batches(spark, rows_root, OBSERVATION_COLUMNS).drop("batch_id")


def running_area_mean(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    available_now: bool = True,
    snapshot_every: int = 20,
) -> DataFrame:
    """Running row count and mean temperature per area over the message stream.

    The aggregate state lives in the checkpoint's state store; each micro-batch
    writes the areas it changed (update mode) to a change log with a snapshot
    every ``snapshot_every`` batches (``streaming.batches.ChangeLog``), and the
    current result is the newest entry per area. Returns ``zip_code, city,
    n_rows, avgTemp``.
    """
    readings = unpack_messages(message_stream(spark, source, kafka_servers, files_per_batch))
    agg = readings.groupBy("zip_code", "city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("temperature").cast("double")).alias("avgTemp")
    )
    log = bt.ChangeLog(
        spark, out_root, ["zip_code", "city"], ["n_rows", "avgTemp"],
        "zip_code string, city string, n_rows long, avgTemp double", snapshot_every,
    )
    bt.start(agg.writeStream.outputMode("update").foreachBatch(log.record), checkpoint, available_now)
    return log.current()


def hourly_weather(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    allowed_lag: dt.timedelta = dt.timedelta(hours=1),
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    available_now: bool = True,
    snapshot_every: int = 20,
) -> DataFrame:
    """Readings, mean and highest temperature per ZIP and hour over the message stream.

    A reading is late if it is dated more than ``allowed_lag`` before its own message was
    published. Late readings go to the Parquet folder ``<out_root>/late`` and, like those
    without a time, don't count. As lateness depends on nothing but the reading and its
    message, no order of messages and no cut into micro-batches changes the result.

    Hours are never closed, so the state store keeps one entry per ZIP and hour; a
    watermark would drop readings by what other messages carry. Changed hours are written
    to a change log per micro-batch. Returns ``zip_code, hour, n_readings, avg_temp,
    max_temp``, with hours still running as they stand.
    """
    columns = ["msg_offset", "msg_partition", "msg_time"]

    def readings() -> DataFrame:
        rows = unpack_messages(message_stream(spark, source, kafka_servers, files_per_batch), columns)
        oldest = F.col("msg_time") - F.lit(allowed_lag)
        return rows.where("updated_date is not null").withColumn("late", F.coalesce(F.col("updated_date") < oldest, F.lit(False)))

    late = readings().where("late").drop("late").writeStream.format("parquet").option("path", f"{out_root}/late")
    bt.start(late, f"{checkpoint}/late", available_now)
    hours = readings().where("not late").groupBy("zip_code", truncate_to_hour(F.col("updated_date")).alias("hour")).agg(
        F.count("*").alias("n_readings"), F.avg(F.col("temperature").cast("double")).alias("avg_temp"),
        F.max("temperature").alias("max_temp"),
    )
    log = bt.ChangeLog(
        spark, f"{out_root}/hours", ["zip_code", "hour"], ["n_readings", "avg_temp", "max_temp"],
        "zip_code string, hour timestamp_ntz, n_readings long, avg_temp double, max_temp float", snapshot_every,
    )
    bt.start(hours.writeStream.outputMode("update").foreachBatch(log.record), f"{checkpoint}/hours", available_now)
    return log.current()


def hot_alerts(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    above: float = 83.0,
    files_per_batch: int | None = None,
    kafka_servers: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Each distinct hot ``(zip_code, city, hotTemp)`` emitted once, with the first
    offset that carried it; emitted triples are remembered across restarts."""
    alerts = f"{out_root}/alerts"
    stream = unpack_messages(message_stream(spark, source, kafka_servers, files_per_batch))
    hot = stream.where(F.col("temperature") > F.lit(above)).select(
        "zip_code", "city", F.col("temperature").alias("hotTemp"), F.col("msg_offset").alias("first_offset")
    )
    firsts = bt.first_of_each(hot, ["zip_code", "city", "hotTemp"], ["first_offset"])
    writer = firsts.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: bt.write_batch(batch, alerts, batch_id))
    bt.start(writer, checkpoint, available_now)
    return bt.read_batches(
        spark, alerts, "zip_code string, city string, hotTemp float, first_offset long"
    ).drop("batch_id")
