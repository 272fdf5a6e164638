"""Forecast of the coming day's mean temperature per ZIP.

All steps work on sums per ZIP and day, so the observation table is read once and a ZIP
with very many readings costs one row a day. The forecast is a weighted sum of a ZIP's
recent mean, its long-run mean and a constant, with weights fitted on the days before.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.times import as_date, ntz_literal

RECENT_DAYS = 7
FIT_DAYS = 14
FEATURES = ["recent", "long_run", "one"]
RECENT_MEAN = [1.0, 0.0, 0.0]


def daily_sums(obs: DataFrame, before: str | dt.date) -> DataFrame:
    """``zip_code, day, total, n`` of the non-null temperatures before midnight of ``before``."""
    known = obs.where((F.col("updated_date") < ntz_literal(as_date(before))) & F.col("temperature").isNotNull())
    return known.groupBy("zip_code", F.col("updated_date").cast("date").alias("day")).agg(
        F.sum(F.col("temperature").cast("double")).alias("total"), F.count("*").alias("n")
    )


def with_history(daily: DataFrame) -> DataFrame:
    """Daily sums with what was known before each day: ``recent``, the mean over the seven
    days before it (the long-run mean if they have no reading), ``long_run``, the mean over
    all earlier days, and ``n_before``, the readings behind it."""
    day_no = F.unix_date("day")
    days = Window.partitionBy("zip_code").orderBy(day_no)
    recent, earlier = days.rangeBetween(-RECENT_DAYS, -1), days.rangeBetween(Window.unboundedPreceding, -1)
    long_run = F.sum("total").over(earlier) / F.sum("n").over(earlier)
    return daily.withColumns({
        "has_recent": F.sum("n").over(recent) > 0,
        "recent": F.coalesce(F.sum("total").over(recent) / F.sum("n").over(recent), long_run),
        "long_run": long_run,
        "one": F.lit(1.0),
        "n_before": F.sum("n").over(earlier),
    })


def _weighted_sum(weights: list[float]) -> Column:
    return sum((F.col(name) * weight for name, weight in zip(FEATURES, weights)), F.lit(0.0))


def fit_weights(history: DataFrame, before: dt.date) -> list[float]:
    """Weights with the least squared error over the ``FIT_DAYS`` days before ``before``,
    every reading counting alike; those of the recent mean where nothing can be fitted."""
    first = before - dt.timedelta(days=FIT_DAYS)
    past = history.where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(before)) & F.col("n_before").isNotNull())
    products = [F.sum(F.col(a) * F.col(b) * F.col("n")) for a in FEATURES for b in FEATURES]
    row = past.agg(*products, *[F.sum(F.col(a) * F.col("total")) for a in FEATURES]).first()
    if row[0] is None:
        return RECENT_MEAN
    size = len(FEATURES)
    square = np.array(row[: size * size], dtype=float).reshape(size, size)
    return np.linalg.lstsq(square, np.array(row[size * size :], dtype=float), rcond=None)[0].tolist()


def forecast_errors(daily: DataFrame, day: dt.date) -> DataFrame:
    """How far forecasts for a past ``day`` were off, beside the mean of the seven days before it.

    One row ``day, n_zips, forecast_error, recent_mean_error``: mean absolute errors over
    the ZIPs with readings on the day and in the seven days before, weighted by their
    readings. Weights come from the days before ``day`` alone. Null without such ZIPs.
    """
    history = with_history(daily)
    tested = history.where((F.col("day") == F.lit(day)) & F.col("has_recent"))

    def error(forecast: Column) -> Column:
        return F.sum(F.abs(forecast * F.col("n") - F.col("total"))) / F.sum("n")

    return tested.agg(
        F.lit(day).alias("day"), F.count("*").alias("n_zips"),
        error(_weighted_sum(fit_weights(history, day))).alias("forecast_error"),
        error(F.col("recent")).alias("recent_mean_error"),
    )


def forecast_day(daily: DataFrame, day: dt.date, weights: list[float] | None = None) -> DataFrame:
    """``zip_code, n_readings, forecast`` for ``day`` from the daily sums before it, one row
    for every ZIP with a reading. ``weights`` are fitted on the days before if not given."""
    known = daily.where(F.col("day") < F.lit(day))
    if weights is None:
        weights = fit_weights(with_history(known), day)
    none = [F.lit(None).cast(t).alias(c) for c, t in (("total", "double"), ("n", "long"))]
    asked = known.select("zip_code").distinct().select("zip_code", F.lit(day).alias("day"), *none)
    history = with_history(known.unionByName(asked)).where(F.col("day") == F.lit(day))
    return history.select("zip_code", F.col("n_before").alias("n_readings"), _weighted_sum(weights).alias("forecast"))
