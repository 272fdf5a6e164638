"""Comparison of what was fetched, published and landed, and repair of what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.times import ntz_literal

STAGES = ["n_fetched", "n_published", "n_landed"]


def reconcile_stages(fetched: DataFrame, published: DataFrame, landed: DataFrame) -> DataFrame:
    """Readings per ``zip_code`` and ``day`` in each of three stages, and how many were lost
    before and after the topic.

    Each stage has ``zip_code`` and ``updated_date``; readings without a time are left
    out, and a null ZIP is a group of its own. The stages are counted together in one
    aggregate rather than joined, so a row is there if any stage has it.
    """
    parts = [
        df.where("updated_date is not null").select(
            "zip_code", F.col("updated_date").cast("date").alias("day"),
            *[F.lit(int(stage == name)).alias(name) for name in STAGES],
        )
        for stage, df in zip(STAGES, (fetched, published, landed))
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("zip_code", "day").agg(
        *[F.sum(name).alias(name) for name in STAGES]
    )
    return counts.withColumns({
        "lost_before_topic": F.greatest(F.col("n_fetched") - F.col("n_published"), F.lit(0)),
        "lost_after_topic": F.greatest(F.col("n_published") - F.col("n_landed"), F.lit(0)),
    })


def missing_readings(readings: DataFrame, landed: DataFrame) -> DataFrame:
    """``readings`` (request_id, zip_code, city, temperature, updated_date) that no row of
    ``landed`` has with the same ZIP and time, nulls being equal.

    Of readings that share both, the one with the smallest request id is kept. ``landed``
    is read only for the span of times that the readings cover.
    """
    place = ["zip_code", "updated_date"]
    firsts = readings.groupBy(*place).agg(F.min(F.struct("request_id", "city", "temperature")).alias("first"))
    span = readings.agg(F.min("updated_date"), F.max("updated_date"), F.count_if(F.col("updated_date").isNull())).first()
    covered = F.col("updated_date").isNull() if span[2] else F.lit(False)
    if span[0]:
        covered = covered | F.col("updated_date").between(ntz_literal(span[0]), ntz_literal(span[1]))
    known = landed.where(covered).select(*place).distinct().toDF("known_zip", "known_date")
    same = F.col("zip_code").eqNullSafe(F.col("known_zip")) & F.col("updated_date").eqNullSafe(F.col("known_date"))
    return firsts.join(known, same, "left_anti").select(
        "first.request_id", "zip_code", "first.city", "first.temperature", "updated_date"
    )
