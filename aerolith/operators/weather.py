"""Reports over the observation table ``(zip_code, city, temperature, updated_date)``.

Conventions shared by every report:

* An area is a ``(zip_code, city)`` pair compared exactly; a null city is a
  group of its own, and cities differing in case or spaces are different.
* Means are over non-null temperatures, returned as double; repeated rows
  count each time.
* A lookback keeps rows from midnight ``days`` days before ``as_of`` onward,
  with no upper bound, so late-arriving and future-dated rows count.

All aggregates are plain ``groupBy`` aggregates, so Spark combines them on the
map side before the shuffle; a ZIP holding a large share of the rows costs one
partial row per input partition, not one overloaded task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.times import lookback_start, ntz_literal
from aerolith.operators.nearest import nearest_site
from aerolith.operators.topk import ranked_top_k

AREA = ["zip_code", "city"]
HOT_ABOVE = 83.0
# ZIP codes the area-history report lists by default.
DEFAULT_HISTORY_ZIPS = ("30417", "07731", "94612")
DEFAULT_AS_OF = "2024-01-31"


def lookback_filter(
    obs: DataFrame, as_of: str | dt.date | None = DEFAULT_AS_OF, days: int = 7, ts: str = "updated_date"
) -> DataFrame:
    """Rows at or after midnight of ``as_of`` minus ``days``; null times fail.

    The cutoff is computed once as a literal, so it is pushed into the Parquet scan.
    """
    return obs.where(F.col(ts) >= ntz_literal(lookback_start(as_of, days)))


def mean_temperature(group: DataFrame, out: str = "avgTemp") -> DataFrame:
    """Mean of the non-null temperatures of each group, as double."""
    return group.agg(F.avg(F.col("temperature").cast("double")).alias(out))


def area_week_avg(obs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Mean temperature per area over the lookback: ``zip_code, city, avgTemp``."""
    return mean_temperature(lookback_filter(obs, as_of, days).groupBy(*AREA))


def city_day_avg(obs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Mean temperature per city name (all its ZIP codes pooled): ``city, avgTemp``."""
    return mean_temperature(lookback_filter(obs, as_of, days).groupBy("city"))


def hot_areas(obs: DataFrame, above: float = HOT_ABOVE) -> DataFrame:
    """Distinct ``(zip_code, city, hotTemp)`` with temperature strictly above ``above``."""
    return (
        obs.where(F.col("temperature") > F.lit(above))
        .select(*AREA, F.col("temperature").alias("hotTemp"))
        .distinct()
    )


def hot_cities(obs: DataFrame, above: float = HOT_ABOVE) -> DataFrame:
    """Distinct ``(city, temperature)`` strictly above ``above``, ZIP codes pooled."""
    return obs.where(F.col("temperature") > F.lit(above)).select("city", "temperature").distinct()


def well_sampled_areas(obs: DataFrame, more_than: int = 10) -> DataFrame:
    """All-time row count per area, kept when strictly above ``more_than``."""
    counts = obs.groupBy(*AREA).agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") > more_than)


def area_history_rows(obs: DataFrame, zip_codes: Sequence[str] = DEFAULT_HISTORY_ZIPS) -> DataFrame:
    """All readings of the listed ZIP codes (exact string match), repeats kept."""
    return obs.where(F.col("zip_code").isin(list(zip_codes))).select(
        "zip_code", "city", "temperature", "updated_date"
    )


def newest_first(df: DataFrame) -> DataFrame:
    """Order readings newest first; ties broken by zip, city and temperature."""
    return df.orderBy(
        F.col("updated_date").desc_nulls_last(),
        F.col("zip_code").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("temperature").asc_nulls_last(),
    )


def top_cities(city_means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` warmest cities of a ``(city, avgTemp)`` table, ranked 1..k.

    Cities with no mean are skipped; ties go to the smaller city name, null last.
    """
    order = [F.col("avgTemp").desc(), F.col("city").asc_nulls_last()]
    return ranked_top_k(city_means.where(F.col("avgTemp").isNotNull()), order, k)


def daily_area_avg(obs: DataFrame, day: str | dt.date | None = None) -> DataFrame:
    """Mean temperature and row count per area on one calendar day.

    Without ``day`` the latest calendar date in the table is used, read beforehand from
    the timestamp column alone; a table without any time gives no rows. Either way the day's bounds are literals that reach
    the Parquet scan, which skips row groups of other days.
    """
    if day is None:
        latest = obs.agg(F.max("updated_date")).first()[0]
        if latest is None:
            obs = obs.limit(0)
        day = latest.date() if latest else dt.date(1970, 1, 1)
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time())
    end = start + dt.timedelta(days=1)
    kept = obs.where((F.col("updated_date") >= ntz_literal(start)) & (F.col("updated_date") < ntz_literal(end)))
    return kept.groupBy(*AREA).agg(
        F.avg(F.col("temperature").cast("double")).alias("avgTemp"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_area_times(obs: DataFrame) -> DataFrame:
    """The latest reading time of every area: ``latest_zip, latest_city, latest``."""
    areas = obs.where(F.col("updated_date").isNotNull()).groupBy(*AREA).agg(F.max("updated_date").alias("latest"))
    return areas.toDF("latest_zip", "latest_city", "latest")


def latest_area_temperature(obs: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Per area: the latest reading time, the summed temperature of the rows tied
    at it (a repeated row adds twice) and how many rows tie.

    ``latest`` is a stored result of ``latest_area_times``. It has one row per area,
    so while its files are small Spark broadcasts it and the readings are not
    shuffled; beyond that size Spark picks a shuffled join by itself.
    """
    latest = latest_area_times(obs) if latest is None else latest
    tied = obs.join(
        latest,
        F.col("zip_code").eqNullSafe(F.col("latest_zip"))
        & F.col("city").eqNullSafe(F.col("latest_city"))
        & (F.col("updated_date") == F.col("latest")),
    )
    return tied.groupBy(*AREA, "latest").agg(
        F.sum(F.col("temperature").cast("double")).alias("temperature"),
        F.count(F.lit(1)).alias("n_tied"),
    )


def area_daily_summary(obs: DataFrame) -> DataFrame:
    """Per area and calendar day: row count and min, max and mean temperature."""
    return (
        obs.where(F.col("updated_date").isNotNull())
        .groupBy(*AREA, F.to_date("updated_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.avg(F.col("temperature").cast("double")).alias("avg_temp"),
        )
    )


def area_temperature_percentiles(obs: DataFrame) -> DataFrame:
    """Median and 95th percentile per area, with the count: ``zip_code, city, n, p50, p95``.

    Readings are first counted per area and temperature, and ranks are then taken over the
    few different temperatures of an area. So an area with very many readings is summed up
    before the shuffle, and the percentiles are exact.
    """
    counts = obs.where(F.col("temperature").isNotNull()).groupBy(*AREA, "temperature").agg(F.count("*").alias("_n"))
    area = Window.partitionBy(*AREA)
    ranked = counts.withColumns(
        {"_upto": F.sum("_n").over(area.orderBy("temperature")), "_all": F.sum("_n").over(area)}
    )

    def percentile(share: float):
        return F.min(F.when(F.col("_upto") >= F.col("_all") * share, F.col("temperature")))

    return ranked.groupBy(*AREA).agg(
        F.sum("_n").alias("n"), percentile(0.5).alias("p50"), percentile(0.95).alias("p95")
    )


def reporting_areas_per_day(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximately distinct ZIP codes per calendar day (HyperLogLog++)."""
    return (
        obs.where(F.col("updated_date").isNotNull())
        .groupBy(F.to_date("updated_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("zip_code", rsd).alias("approx_zips"),
        )
    )


def observation_quality_report(
    obs: DataFrame, start: str = "2024-01-01 00:00:00", end: str = "2024-02-01 00:00:00"
) -> DataFrame:
    """Data-quality profile per ZIP code.

    Rows are first collapsed to one row per distinct observation with its copy
    count (a partial aggregate), which gives duplicates directly; the per-ZIP
    step then sums counts and counts distinct city strings.
    """
    lo = ntz_literal(dt.datetime.fromisoformat(start))
    hi = ntz_literal(dt.datetime.fromisoformat(end))
    distinct_rows = obs.groupBy("zip_code", "city", "temperature", "updated_date").agg(
        F.count(F.lit(1)).alias("_c")
    )
    c = F.col("_c")
    return distinct_rows.groupBy("zip_code").agg(
        F.sum(c).alias("n_rows"),
        F.sum(c - 1).alias("n_dup"),
        F.sum(F.when(F.col("city").isNull(), c).otherwise(0)).alias("n_null_city"),
        F.sum(F.when(F.col("temperature").isNull(), c).otherwise(0)).alias("n_null_temp"),
        F.sum(F.when(F.col("updated_date").isNull(), c).otherwise(0)).alias("n_null_time"),
        F.sum(F.when(F.col("updated_date") < lo, c).otherwise(0)).alias("n_before"),
        F.sum(F.when(F.col("updated_date") >= hi, c).otherwise(0)).alias("n_after"),
        F.count_distinct("city").alias("n_cities"),
    )


def with_day(obs: DataFrame) -> DataFrame:
    """Observations with their calendar ``day``: the partition column of a
    day-partitioned observation table (null times go to the null partition)."""
    return obs.withColumn("day", F.to_date("updated_date"))


def lookback_filter_by_day(
    obs_by_day: DataFrame, as_of: str | dt.date | None = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Lookback over a day-partitioned table: the cutoff is applied to ``day`` as
    well, so whole day folders before it are pruned before any file is opened."""
    start = lookback_start(as_of, days)
    return lookback_filter(obs_by_day, as_of, days).where(F.col("day") >= F.lit(start.date()))


def hot_streaks(obs: DataFrame, above: float = HOT_ABOVE, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive calendar days on which an area's
    highest temperature was strictly above ``above``.

    Rows are first reduced to one maximum per area and day (a partial
    aggregate), so the window that numbers the hot days runs over at most one
    row per area and day, whatever the number of readings. Consecutive days
    share ``day - row_number``, which identifies each run.
    """
    from pyspark.sql import Window

    daily = (
        obs.where(F.col("updated_date").isNotNull() & F.col("temperature").isNotNull())
        .groupBy(*AREA, F.to_date("updated_date").alias("day"))
        .agg(F.max("temperature").alias("max_temp"))
    )
    hot = daily.where(F.col("max_temp") > F.lit(above))
    order = Window.partitionBy(*AREA).orderBy("day")
    runs = hot.withColumn("_run", F.date_sub(F.col("day"), F.row_number().over(order)))
    streaks = runs.groupBy(*AREA, "_run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("max_temp").alias("peak_temp"),
    )
    return streaks.where(F.col("n_days") >= min_days).drop("_run")


def usual_city(obs: DataFrame) -> DataFrame:
    """``zip_code, usual_city``: the city name found on most rows of each ZIP, without
    spaces around it. Ties go to the smallest name; null where no row has one."""
    name = F.nullif(F.trim("city"), F.lit(""))
    counts = obs.groupBy("zip_code", name.alias("name")).agg(F.count("*").alias("n"))
    most = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("name").alias("name"))))
    return counts.groupBy("zip_code").agg(most.alias("most")).select("zip_code", F.col("most.name").alias("usual_city"))


def curated_observations(obs: DataFrame) -> DataFrame:
    """``zip_code, city, temperature, updated_date, day``: each reading once, with one city
    name per ZIP. Rows without a temperature or a time are dropped."""
    readings = obs.where("temperature is not null and updated_date is not null").select(
        "zip_code", "temperature", "updated_date"
    ).distinct()
    cities = usual_city(obs).withColumnRenamed("zip_code", "known_zip")
    named = readings.join(cities, F.col("zip_code").eqNullSafe(F.col("known_zip")))
    return named.select(
        "zip_code", F.col("usual_city").alias("city"), "temperature", "updated_date",
        F.col("updated_date").cast("date").alias("day"),
    )


def region_daily_weather(payloads: DataFrame) -> DataFrame:
    """Weather bulletin per ``region`` and ``day`` from parsed payloads with ``fetched_at``.

    Extremes and means are over the values that are there. ``prevailing`` is the condition
    of most answers, ties going to the smallest text. Answers without a region are
    dropped. An API knows a few dozen conditions, so counting them per group stays small.
    """
    return payloads.where("region is not null").groupBy("region", F.col("fetched_at").cast("date").alias("day")).agg(
        F.count("*").alias("n_responses"),
        F.count_distinct("name").alias("n_places"),
        F.min("temp_f").alias("min_temp_f"),
        F.max("temp_f").alias("max_temp_f"),
        F.avg(F.col("humidity").cast("double")).alias("avg_humidity"),
        F.max("gust_mph").alias("max_gust_mph"),
        F.mode("condition_text", True).alias("prevailing"),
    )


def area_climate_departure(readings: DataFrame, normals: DataFrame, stations: DataFrame) -> DataFrame:
    """How far each ZIP's monthly mean lies from the long-term normal of the nearest station.

    ``readings`` has ``request_id, zip_code, temperature`` (Fahrenheit), ``updated_date,
    lat, lon``; a ZIP lies where its first request with a place says. ``normals`` has
    ``station_id, month, normal`` in Celsius and ``stations`` their places. Only stations
    with a normal for the month are considered. Means and normals are in Fahrenheit.
    """
    known = readings.where("temperature is not null and updated_date is not null and zip_code is not null")
    months = known.groupBy("zip_code", F.month("updated_date").alias("month")).agg(
        F.avg(F.col("temperature").cast("double")).alias("avg_temp")
    )
    placed = known.where("lat is not null and lon is not null").groupBy("zip_code").agg(
        F.min(F.struct("request_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))).alias("first")
    )
    places = months.join(placed, "zip_code").select(F.col("zip_code").alias("place_id"), "month", "first.lat", "first.lon")
    sites = normals.join(stations, "station_id").withColumnRenamed("station_id", "site_id")
    nearest = nearest_site(places, sites, ["month"]).withColumnsRenamed({"place_id": "zip_code", "site_id": "station_id"})
    normal_temp = F.col("normal") * 9 / 5 + 32
    return months.join(nearest, ["zip_code", "month"]).join(normals, ["station_id", "month"]).select(
        "zip_code", "month", "station_id", "distance_km", "avg_temp", normal_temp.alias("normal_temp"),
        (F.col("avg_temp") - normal_temp).alias("departure"),
    )
