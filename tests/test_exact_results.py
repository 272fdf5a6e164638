"""Small rules of single jobs, each on rows made up for it, and the accuracy of approximate reports."""

from __future__ import annotations

import datetime as dt
import glob

import duckdb
import pytest
from pyspark.sql import functions as F

from aerolith.operators.weather import area_temperature_percentiles, daily_area_avg
from aerolith.operators.words import weighted_char_count
from aerolith.plans import audience_jobs, station_jobs, text_jobs, weather_reports
from aerolith.streaming.ingest import ingest_messages

OBS = "zip_code string, city string, temperature float, updated_date timestamp_ntz"


def test_characters_are_lower_cased_one_by_one(spark):
    words = {"İX": 3, "ΟΣ": 2, "\U00010400a": 2}
    lines = spark.createDataFrame([(" ".join([w] * n),) for w, n in words.items()], "line string")
    found = {r.char: r.total for r in weighted_char_count(lines, 1).collect()}
    assert found == {"i": 3, "x": 3, "ο": 2, "σ": 2, "\U00010428": 2, "a": 2}
    assert sum(found.values()) == sum(len(w) * n for w, n in words.items())


def test_latest_day_of_an_empty_table(spark):
    assert daily_area_avg(spark.createDataFrame([], OBS)).count() == 0
    assert daily_area_avg(spark.createDataFrame([("1", "a", 1.0, None)], OBS)).count() == 0


def test_signed_reading_without_a_number_is_written(spark, tmp_path):
    lines = ["0000123456999991950010106".ljust(87) + t for t in ("+00x11", "+00111")]
    rows = [("f", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "src_file string, line_no long, line string").write.parquet(str(tmp_path / "station_lines.parquet"))
    assert [r.temperature for r in station_jobs.distinct_station_readings(spark, str(tmp_path)).collect()] == [pytest.approx(1.1), None]
    assert station_jobs.yearly_max_temperature(spark, str(tmp_path)).count() == 1


def test_percentiles_of_an_area(spark):
    rows = [("1", None, float(t), None) for t in range(1, 101)] + [("1", None, None, None), ("2", "a", 5.0, None)]
    found = area_temperature_percentiles(spark.createDataFrame(rows, OBS)).collect()
    assert sorted(map(tuple, found)) == [("1", None, 100, 50.0, 95.0), ("2", "a", 1, 5.0, 5.0)]


def exact(tables, sql):
    return {row[:-1]: row[-1] for row in duckdb.connect().execute(sql.format(tables)).fetchall()}


@pytest.mark.parametrize("job, key, estimate, sql", [
    (weather_reports.reporting_areas_per_day_approx, ["day"], "approx_zips",
     "SELECT updated_date::DATE, count(DISTINCT zip_code) FROM '{}/weather_obs.parquet' WHERE updated_date IS NOT NULL GROUP BY 1"),
    (audience_jobs.page_visitors_approx, ["page"], "approx_visitors",
     "SELECT page, count(DISTINCT user_id) FROM '{}/page_visits.parquet' GROUP BY 1"),
])
def test_estimated_counts_are_close(spark, tables, job, key, estimate, sql):
    want = exact(tables, sql)
    got = {tuple(r[k] for k in key): r[estimate] for r in job(spark, tables).collect()}
    off = [abs(got[k] - n) > 0.05 * n for k, n in want.items()]
    assert got.keys() == want.keys() and sum(off) <= 0.05 * len(off)


def test_estimated_vocabulary_is_close(spark, tables):
    found = text_jobs.approx_distinct_words(spark, tables).first()
    assert found.approx_words == pytest.approx(text_jobs.distinct_word_count(spark, tables).first().n_words, rel=0.02)


def test_yearly_quantiles_have_the_right_rank(spark, tables):
    valid = station_jobs.valid_station_readings(spark, tables).where("year is not null")
    found = station_jobs.yearly_temperature_quantiles_approx(spark, tables)
    ranks = valid.join(found, "year").groupBy("year", "n").agg(
        *[F.count_if(F.col("temperature") < F.col(q)).alias(f"under_{q}") for q in ("p50", "p90")],
        *[F.count_if(F.col("temperature") <= F.col(q)).alias(f"upto_{q}") for q in ("p50", "p90")],
    ).collect()
    assert ranks and all(
        r[f"under_{q}"] - 1 - 0.01 * r.n <= share * r.n <= r[f"upto_{q}"] + 1 + 0.01 * r.n
        for r in ranks for q, share in (("p50", 0.5), ("p90", 0.9))
    )


def test_word_count_output_replaces_the_earlier_one(spark, tmp_path):
    for i, text in enumerate(["one two", "two"]):
        spark.createDataFrame([("f", 1, text)], "file_name string, line_no long, line string").write.parquet(str(tmp_path / f"{i}/text_lines.parquet"))
        text_jobs.word_count(spark, str(tmp_path / str(i)))
    assert [r.value for r in spark.table("word_count").collect()] == ["two\t1"]
