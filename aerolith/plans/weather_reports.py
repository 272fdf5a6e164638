"""Weather report jobs over the landed observation table.

Each job reads ``weather_obs`` from a folder of Parquet tables, runs one report
and, where the report is a saved result, drops and rebuilds its result table
below the shared folder. Jobs return the stored result, so a caller that shows
or counts it reads the saved files instead of running the report again.

The ``*_SQL`` constants state each report's result in plain SQL over a view
named ``weather_obs`` (default parameters); tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolith.functions.station import decode_station_lines
from aerolith.functions.times import as_date
from aerolith.operators import forecast as fc
from aerolith.operators import messages as msg
from aerolith.operators import stations as st
from aerolith.operators import weather as wx
from aerolith.operators.reconcile import missing_readings, reconcile_stages
from aerolith.plans.ingest_jobs import ACCEPTED_READINGS_CTE, FETCH_OBSERVATIONS_SQL
from aerolith.session import materialize, read_table, run_dir
from aerolith.sinks.catalog import (
    day_partitioned_table,
    observation_append,
    replace_stored_view,
    replace_table,
    replace_view,
)

OBSERVATIONS = "weather_obs"
OBSERVATION_VIEW = "weather_observations"


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBSERVATIONS)


def _saved(df: DataFrame, name: str) -> DataFrame:
    return replace_table(df, name, run_dir(df.sparkSession, f"tables/{name}"))


LOOKBACK_OBSERVATIONS_SQL = """
SELECT zip_code, city, temperature, updated_date FROM weather_obs
WHERE updated_date >= TIMESTAMP '2024-01-24 00:00:00'
"""


def lookback_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations from midnight seven days before 2024-01-31 onward."""
    return wx.lookback_filter(_obs(spark, tables_dir), wx.DEFAULT_AS_OF, 7)


AREA_WEEK_AVG_SQL = """
SELECT zip_code, city, avg(temperature::DOUBLE) AS avgTemp FROM weather_obs
WHERE updated_date >= TIMESTAMP '2024-01-24 00:00:00'
GROUP BY zip_code, city
"""


def area_week_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day mean per area, saved as the ``area_week_avg`` table."""
    return _saved(wx.area_week_avg(_obs(spark, tables_dir)), "area_week_avg")


def observations_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild ``observations_by_day``: the observation table partitioned by day."""
    obs = wx.with_day(_obs(spark, tables_dir))
    return day_partitioned_table(obs, "observations_by_day", run_dir(spark, "tables/observations_by_day"))


AREA_WEEK_AVG_PARTITIONED_SQL = AREA_WEEK_AVG_SQL


def area_week_avg_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day mean per area read from the day-partitioned observation table;
    the day folders before the cutoff are pruned, not scanned."""
    by_day = observations_by_day(spark, tables_dir)
    return wx.mean_temperature(wx.lookback_filter_by_day(by_day, wx.DEFAULT_AS_OF, 7).groupBy(*wx.AREA))


HOT_AREAS_SQL = """
SELECT DISTINCT zip_code, city, temperature AS hotTemp FROM weather_obs WHERE temperature > 83
"""


def hot_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hot readings per area over all time, saved as ``hot_areas``."""
    return _saved(wx.hot_areas(_obs(spark, tables_dir)), "hot_areas")


AREA_HISTORY_SQL = """
SELECT zip_code, city, temperature, updated_date FROM weather_obs
WHERE zip_code IN ('30417', '07731', '94612')
ORDER BY updated_date DESC NULLS LAST, zip_code, city NULLS LAST, temperature NULLS LAST
"""


def area_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of three ZIP codes, newest first, saved as ``area_history``."""
    saved = _saved(wx.area_history_rows(_obs(spark, tables_dir)), "area_history")
    return wx.newest_first(saved)


HOT_CITIES_SQL = """
SELECT DISTINCT city, temperature FROM weather_obs WHERE temperature > 83
"""


def hot_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hot ``(city, temperature)`` read through the observation view."""
    view = replace_view(spark, OBSERVATION_VIEW, _obs(spark, tables_dir))
    return _saved(wx.hot_cities(view), "hot_cities")


CITY_DAY_AVG_SQL = """
SELECT city, avg(temperature::DOUBLE) AS avgTemp FROM weather_obs
WHERE updated_date >= TIMESTAMP '2024-01-30 00:00:00'
GROUP BY city
"""


def city_day_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per city name over the last day, saved as ``city_day_avg``."""
    return _saved(wx.city_day_avg(_obs(spark, tables_dir)), "city_day_avg")


WELL_SAMPLED_AREAS_SQL = """
SELECT zip_code, city, count(*) AS count FROM weather_obs
GROUP BY zip_code, city HAVING count(*) > 10
"""


def well_sampled_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with more than ten readings, exposed as the session view of that name."""
    return replace_view(spark, "well_sampled_areas", wx.well_sampled_areas(_obs(spark, tables_dir)))


WARMEST_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avgTemp DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
       city, avgTemp
FROM (""" + CITY_DAY_AVG_SQL + """) m
WHERE avgTemp IS NOT NULL
ORDER BY avgTemp DESC, city ASC NULLS LAST
LIMIT 10
"""


def warmest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten warmest cities of the last day, ranked from the saved city means."""
    return wx.top_cities(city_day_avg(spark, tables_dir), 10)


DAILY_AREA_AVG_SQL = """
SELECT zip_code, city, avg(temperature::DOUBLE) AS avgTemp, count(*) AS n_rows FROM weather_obs
WHERE CAST(updated_date AS DATE) = (SELECT max(CAST(updated_date AS DATE)) FROM weather_obs)
GROUP BY zip_code, city
"""


def daily_area_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard map: mean per area on the latest calendar day in the table."""
    return wx.daily_area_avg(_obs(spark, tables_dir))


LATEST_AREA_TEMPERATURE_SQL = """
WITH t AS (SELECT * FROM weather_obs WHERE updated_date IS NOT NULL),
     m AS (SELECT zip_code, city, max(updated_date) AS latest FROM t GROUP BY zip_code, city)
SELECT m.zip_code, m.city, m.latest, sum(t.temperature::DOUBLE) AS temperature, count(*) AS n_tied
FROM m JOIN t ON t.zip_code = m.zip_code AND t.city IS NOT DISTINCT FROM m.city
             AND t.updated_date = m.latest
GROUP BY m.zip_code, m.city, m.latest
"""


def latest_area_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard live view: temperature at each area's latest reading time."""
    obs = _obs(spark, tables_dir)
    latest = materialize(wx.latest_area_times(obs), run_dir(spark, "latest_area_times"))
    return wx.latest_area_temperature(obs, latest)


AREA_DAILY_SUMMARY_SQL = """
SELECT zip_code, city, CAST(updated_date AS DATE) AS day, count(*) AS n_rows,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(temperature::DOUBLE) AS avg_temp
FROM weather_obs WHERE updated_date IS NOT NULL
GROUP BY zip_code, city, CAST(updated_date AS DATE)
"""


def area_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and day: count, minimum, maximum and mean temperature."""
    return wx.area_daily_summary(_obs(spark, tables_dir))


def area_temperature_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per area."""
    return wx.area_temperature_percentiles(_obs(spark, tables_dir))


def reporting_areas_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct ZIP codes reporting each day."""
    return wx.reporting_areas_per_day(_obs(spark, tables_dir))


OBSERVATION_QUALITY_REPORT_SQL = """
SELECT zip_code, count(*) AS n_rows,
       count(*) - count(DISTINCT (zip_code, city, temperature, updated_date)) AS n_dup,
       count(*) FILTER (WHERE city IS NULL) AS n_null_city,
       count(*) FILTER (WHERE temperature IS NULL) AS n_null_temp,
       count(*) FILTER (WHERE updated_date IS NULL) AS n_null_time,
       count(*) FILTER (WHERE updated_date < TIMESTAMP '2024-01-01 00:00:00') AS n_before,
       count(*) FILTER (WHERE updated_date >= TIMESTAMP '2024-02-01 00:00:00') AS n_after,
       count(DISTINCT city) AS n_cities
FROM weather_obs GROUP BY zip_code
"""


def observation_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ZIP profile of duplicates, nulls, late and future rows."""
    return wx.observation_quality_report(_obs(spark, tables_dir))


def weather_batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch report job.

    Registers the observation view, rebuilds the hot-city and city-mean tables,
    exposes the sample counts as a view, prints the ten warmest cities read from
    the saved means and returns them.
    """
    replace_view(spark, OBSERVATION_VIEW, _obs(spark, tables_dir))
    view = spark.table(OBSERVATION_VIEW)
    _saved(wx.hot_cities(view), "hot_cities")
    means = _saved(wx.city_day_avg(view), "city_day_avg")
    replace_view(spark, "well_sampled_areas", wx.well_sampled_areas(view))
    top = wx.top_cities(means, 10)
    top.show(10, truncate=False)
    return top


MENU_CHOICES = {
    "1": ("area_history", wx.area_history_rows),
    "2": ("area_week_avg", wx.area_week_avg),
    "3": ("hot_areas", wx.hot_areas),
}


def run_menu_choice(spark: SparkSession, tables_dir: str, choice: str) -> DataFrame:
    """Rebuild the result table of one menu choice (1, 2 or 3) and return it."""
    if choice not in MENU_CHOICES:
        raise ValueError(f"unknown menu choice {choice!r}; pick one of {sorted(MENU_CHOICES)}")
    name, report = MENU_CHOICES[choice]
    saved = _saved(report(_obs(spark, tables_dir)), name)
    return wx.newest_first(saved) if name == "area_history" else saved


def weather_menu_reports(spark: SparkSession, tables_dir: str, choices: str = "123") -> DataFrame:
    """Menu report job: rebuild the tables of the given choices, in order.

    Returns one row per choice with the rebuilt table and its row count.
    """
    rows = []
    for choice in choices:
        table = run_menu_choice(spark, tables_dir, choice)
        rows.append((choice, MENU_CHOICES[choice][0], table.count()))
    return spark.createDataFrame(rows, "choice string, result_table string, n_rows long")


HOT_STREAK_AREAS_SQL = """
WITH d AS (SELECT zip_code, city, CAST(updated_date AS DATE) AS day, max(temperature) AS max_temp
           FROM weather_obs WHERE updated_date IS NOT NULL AND temperature IS NOT NULL
           GROUP BY zip_code, city, CAST(updated_date AS DATE)),
h AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY zip_code, city ORDER BY day) AS INTEGER) AS run
      FROM d WHERE max_temp > 83)
SELECT zip_code, city, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, max(max_temp) AS peak_temp
FROM h GROUP BY zip_code, city, run HAVING count(*) >= 3
"""


def hot_streak_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with daily maxima above 83 degrees on three or more consecutive days."""
    return wx.hot_streaks(_obs(spark, tables_dir))


CURATED_OBSERVATIONS_SQL = """
WITH c AS (SELECT zip_code, trim(city, ' ') AS name, count(*) AS n FROM weather_obs GROUP BY ALL),
u AS (SELECT zip_code, first(name ORDER BY n DESC, name) AS city FROM c WHERE name <> '' GROUP BY zip_code)
SELECT DISTINCT o.zip_code, u.city, o.temperature, o.updated_date, o.updated_date::DATE AS day
FROM weather_obs o LEFT JOIN u ON o.zip_code = u.zip_code
WHERE o.temperature IS NOT NULL AND o.updated_date IS NOT NULL
"""


def curated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the clean observation table, one folder a day, and serve it through the
    persistent view ``observations``, which any session of the catalog can read."""
    clean = wx.curated_observations(_obs(spark, tables_dir))
    day_partitioned_table(clean, "curated_observations", run_dir(spark, "tables/curated_observations"))
    return replace_stored_view(spark, "observations", "SELECT * FROM curated_observations")


def next_day_forecast(spark: SparkSession, tables_dir: str, day: str = wx.DEFAULT_AS_OF) -> DataFrame:
    """Forecast of every ZIP's mean temperature on ``day`` from earlier readings alone.

    The error on the day before is saved beside that of the seven-day mean as the table
    ``next_day_forecast_errors``. If the fitted forecast did worse there, the seven-day
    mean is used.
    """
    coming = as_date(day)
    daily = materialize(fc.daily_sums(_obs(spark, tables_dir), coming), run_dir(spark, "next_day_forecast"))
    errors = _saved(fc.forecast_errors(daily, coming - dt.timedelta(days=1)), "next_day_forecast_errors").first()
    worse = errors.n_zips > 0 and errors.forecast_error > errors.recent_mean_error
    return fc.forecast_day(daily, coming, fc.RECENT_MEAN if worse else None)


INGEST_RECONCILIATION_SQL = ACCEPTED_READINGS_CTE + """,
firsts AS (SELECT first(msg_offset ORDER BY msg_offset, msg_partition) AS msg_offset FROM weather_msgs GROUP BY msg_key, msg_value),
s AS (SELECT zip_code, updated_date, 1 AS f, 0 AS p, 0 AS l FROM (""" + FETCH_OBSERVATIONS_SQL + """)
      UNION ALL SELECT zip_code, updated_date, 0, 1, 0 FROM r WHERE msg_offset IN (SELECT msg_offset FROM firsts)
      UNION ALL SELECT zip_code, updated_date, 0, 0, 1 FROM weather_obs)
SELECT zip_code, updated_date::DATE AS day, sum(f)::BIGINT AS n_fetched, sum(p)::BIGINT AS n_published,
       sum(l)::BIGINT AS n_landed, greatest(sum(f) - sum(p), 0)::BIGINT AS lost_before_topic,
       greatest(sum(p) - sum(l), 0)::BIGINT AS lost_after_topic
FROM s WHERE updated_date IS NOT NULL GROUP BY ALL
"""


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings fetched, published and landed per ZIP and day, redelivered messages once."""
    published = msg.unpack_messages(msg.first_copies(read_table(spark, tables_dir, "weather_msgs")))
    fetched = msg.fetch_observations(read_table(spark, tables_dir, "api_responses"))
    return reconcile_stages(fetched, published, _obs(spark, tables_dir))


def observation_backfill(spark: SparkSession, tables_dir: str, table: str, path: str) -> DataFrame:
    """Append the stored API readings that ``table`` lacks and return them. A second run
    finds none. The table is created at ``path`` if absent."""
    readings = msg.fetch_observations(read_table(spark, tables_dir, "api_responses"))
    landed = spark.table(table) if spark.catalog.tableExists(table) else readings.limit(0)
    missing = materialize(missing_readings(readings, landed), run_dir(spark, "observation_backfill"))
    observation_append(missing.select("zip_code", "city", "temperature", "updated_date"), table, path)
    return missing


def area_climate_departure(spark: SparkSession, responses: DataFrame, station_lines: DataFrame) -> DataFrame:
    """Each ZIP's monthly mean against the 1961 to 1990 normal of the nearest weather station."""
    work = run_dir(spark, "area_climate_departure")
    readings = msg.fetch_observations(responses).join(msg.parse_payloads(responses).select("request_id", "lat", "lon"), "request_id")
    decoded = decode_station_lines(station_lines)
    normals = materialize(st.monthly_normals(st.monthly_sums(decoded)), work + "/normals")
    stations = materialize(st.station_places(decoded), work + "/stations")
    return wx.area_climate_departure(materialize(readings, work + "/readings"), normals, stations)
