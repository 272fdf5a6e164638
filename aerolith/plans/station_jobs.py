"""Jobs over fixed-width weather station records (``station_lines``).

``station_lines`` holds one row per text line ``(src_file, line_no, line)``.
Every job decodes the lines with the same projection and then aggregates, sorts
or writes; outputs that must be files are written below the shared folder and
read back.

The ``*_SQL`` constants state results in DuckDB SQL over a view ``station_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.station import decode_station_lines
from aerolith.operators import stations as st
from aerolith.session import materialize, read_table, run_dir
from aerolith.sinks.files import (
    avro_schema_from_file,
    avro_sink,
    delimited_sink,
    named_file_sink,
    range_split_sink,
    read_avro,
    read_delimited,
)

LINES = "station_lines"



def decoded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station lines with every decoded field added."""
    return decode_station_lines(read_table(spark, tables_dir, LINES).select("src_file", "line_no", "line"))


_PARSE_SQL = """
WITH p AS (
  SELECT src_file, line_no, line, length(line) >= 93 AS long,
         substr(line, 88, 1) IN ('+', '-') AS signed,
         TRY_CAST(substr(line, 88, 5) AS INTEGER) AS raw
  FROM station_lines),
d AS (
  SELECT src_file, line_no, line,
         CASE WHEN long THEN substr(line, 5, 6) || '-' || substr(line, 11, 5) END AS station_id,
         CASE WHEN long THEN try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') END AS observed_at,
         CASE WHEN long THEN TRY_CAST(substr(line, 16, 4) AS INTEGER) END AS year,
         CASE WHEN long THEN raw END AS raw,
         CASE WHEN long AND signed THEN raw / 10.0::DOUBLE END AS temperature,
         CASE WHEN long THEN TRY_CAST(substr(line, 93, 1) AS INTEGER) END AS quality,
         NOT long OR NOT signed AS malformed,
         CASE WHEN long THEN raw = 9999 END AS missing
  FROM p),
v AS (SELECT * FROM d WHERE NOT malformed AND NOT coalesce(missing, false) AND quality IN (0, 1, 4, 5, 9))
"""

STATION_RECORD_PARSE_SQL = _PARSE_SQL + """
SELECT src_file, line_no, station_id, observed_at, year, temperature, quality, malformed, missing FROM d
"""


def station_record_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every station line into its fields and flags."""
    return st.station_record_parse(read_table(spark, tables_dir, LINES))


VALID_STATION_READINGS_SQL = _PARSE_SQL + """
SELECT src_file, line_no, station_id, observed_at, year, temperature, quality FROM v
"""


def valid_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only trustworthy readings: signed, not missing, accepted quality."""
    parsed = st.station_record_parse(read_table(spark, tables_dir, LINES))
    return st.valid_readings(parsed).drop("malformed", "missing")


YEARLY_AVG_TEMPERATURE_SQL = _PARSE_SQL + """
SELECT year, sum(raw)::DOUBLE / (count(*) * 10.0) AS avg_temp, count(*) AS n
FROM d WHERE year IS NOT NULL AND temperature IS NOT NULL GROUP BY year
"""


def _yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.yearly_avg_temperature(decoded_lines(spark, tables_dir))


def yearly_avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean over all records; writes ``year<TAB>mean`` lines."""
    out = run_dir(spark, "yearly_avg_temperature")
    means = materialize(_yearly(spark, tables_dir), out + "/result")
    delimited_sink(means.select("year", "avg_temp"), out + "/text")
    return means


YEARLY_AVG_LATEST_FIRST_SQL = YEARLY_AVG_TEMPERATURE_SQL + " ORDER BY year DESC"


def yearly_avg_latest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means, newest year first; writes ``year<TAB>mean`` lines in that
    order to files called ``yearly_avg``."""
    out = run_dir(spark, "yearly_avg_latest_first")
    means = materialize(_yearly(spark, tables_dir), out + "/result")
    named_file_sink(means.select("year", "avg_temp").orderBy(F.col("year").desc()), out + "/text", "yearly_avg")
    return means.orderBy(F.col("year").desc())


YEARLY_AVG_SPLIT_OUTPUT_SQL = _PARSE_SQL + """
SELECT CASE WHEN year < 1930 THEN 0 ELSE 1 END AS bucket, year,
       sum(raw)::DOUBLE / (count(*) * 10.0) AS avg_temp, count(*) AS n
FROM d WHERE year IS NOT NULL AND temperature IS NOT NULL GROUP BY year
ORDER BY bucket, year DESC
"""


def yearly_avg_split_output(spark: SparkSession, tables_dir: str, bound: int = 1930) -> DataFrame:
    """Yearly means split into bucket folders at ``bound``, descending within each."""
    out = run_dir(spark, "yearly_avg_split_output")
    range_split_sink(_yearly(spark, tables_dir), out, "year", [bound])
    back = spark.read.option("lineSep", "\n").text(out)
    parts = F.split(F.col("value"), "\t", 3)
    rows = back.select(
        F.col("bucket").cast("int"),
        parts[0].cast("int").alias("year"),
        parts[1].cast("double").alias("avg_temp"),
        parts[2].cast("bigint").alias("n"),
    )
    return rows.orderBy("bucket", F.col("year").desc())


STATION_SECONDARY_SORT_SQL = _PARSE_SQL + """
SELECT station_id, temperature, substr(line, 16, 4) AS year FROM d
WHERE station_id IS NOT NULL ORDER BY station_id, temperature DESC NULLS LAST, year
"""


def station_secondary_sort(spark: SparkSession, tables_dir: str, name: str = "StationTempRecord") -> DataFrame:
    """Every reading sorted by station, then temperature descending, written as
    text files called ``name``; returns the written rows in that order."""
    out = run_dir(spark, "station_secondary_sort")
    named_file_sink(st.secondary_sort(decoded_lines(spark, tables_dir)), out, name)
    back = read_delimited(
        spark, f"{out}/{name}*", [("station_id", "string"), ("temperature", "double"), ("year", "string")]
    )
    return back.orderBy(F.col("station_id").asc(), F.col("temperature").desc_nulls_last(), F.col("year").asc())


DISTINCT_STATION_READINGS_SQL = _PARSE_SQL + """
SELECT DISTINCT station_id AS stationId, temperature::FLOAT AS temperature, substr(line, 16, 4) AS year
FROM v ORDER BY stationId, temperature DESC, year
"""


def write_distinct_readings(
    spark: SparkSession, tables_dir: str, out: str, schema_path: str | None = None
) -> DataFrame:
    """Write distinct valid readings as Avro under the schema file given, or one derived
    from the rows; a named schema file that does not exist is an error."""
    schema = avro_schema_from_file(spark, schema_path) if schema_path else None
    rows = st.distinct_readings(decoded_lines(spark, tables_dir))
    avro_sink(rows, out, schema)
    return read_avro(spark, out)


def distinct_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid readings, sorted, written as Avro records and read back."""
    out = run_dir(spark, "distinct_station_readings")
    back = write_distinct_readings(spark, tables_dir, out)
    return back.orderBy(F.col("stationId").asc(), F.col("temperature").desc(), F.col("year").asc())


YEARLY_MAX_TEMPERATURE_SQL = _PARSE_SQL + """
SELECT year, max(temperature)::FLOAT AS temperature,
       '[' || array_to_string(list_sort(list_distinct(list(station_id))), ', ') || ']' AS stationId
FROM v WHERE year IS NOT NULL GROUP BY year ORDER BY year DESC
"""


def yearly_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly maximum and reporting stations, written as Avro records, newest first."""
    out = run_dir(spark, "yearly_max_temperature")
    avro_sink(st.yearly_max_temperature(decoded_lines(spark, tables_dir)), out)
    return read_avro(spark, out).orderBy(F.col("year").desc())


STATION_QUALITY_SUMMARY_SQL = _PARSE_SQL + """
SELECT station_id, year, count(*) AS n_lines,
       count(*) FILTER (WHERE NOT malformed AND NOT coalesce(missing, false) AND quality IN (0, 1, 4, 5, 9)) AS n_valid,
       count(*) FILTER (WHERE missing) AS n_missing,
       count(*) FILTER (WHERE malformed) AS n_malformed,
       count(*) FILTER (WHERE NOT malformed AND NOT coalesce(missing, false)
                        AND NOT coalesce(quality IN (0, 1, 4, 5, 9), false)) AS n_bad_quality
FROM d GROUP BY station_id, year
"""


def station_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: counts of valid, missing, malformed and rejected records."""
    return st.station_quality_summary(decoded_lines(spark, tables_dir))


def yearly_temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of valid temperatures per year."""
    return st.yearly_temperature_quantiles(decoded_lines(spark, tables_dir))


STATION_YEARLY_EXTREMES_SQL = _PARSE_SQL + """
SELECT station_id, year,
       min({'t': temperature, 'n': observed_at IS NULL, 'a': observed_at}).t AS min_temp,
       min({'t': temperature, 'n': observed_at IS NULL, 'a': observed_at}).a AS min_at,
       -min({'t': -temperature, 'n': observed_at IS NULL, 'a': observed_at}).t AS max_temp,
       min({'t': -temperature, 'n': observed_at IS NULL, 'a': observed_at}).a AS max_at
FROM v WHERE year IS NOT NULL GROUP BY station_id, year
"""


def station_yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: lowest and highest valid temperature and when each was first seen."""
    return st.yearly_extremes(decoded_lines(spark, tables_dir))


STATION_COVERAGE_GAPS_SQL = _PARSE_SQL + """
, y AS (SELECT DISTINCT station_id, year FROM v WHERE year IS NOT NULL),
s AS (SELECT station_id, min(year) AS lo, max(year) AS hi FROM y GROUP BY station_id),
e AS (SELECT station_id, unnest(range(lo, hi + 1)) AS year FROM s)
SELECT e.station_id, CAST(e.year AS INTEGER) AS year FROM e
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.station_id = e.station_id AND y.year = e.year)
"""


def station_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years without a valid reading inside each station's reporting span."""
    return st.coverage_gaps(decoded_lines(spark, tables_dir))


CLIMATE_ANOMALY_BY_YEAR_SQL = """
WITH v AS (SELECT station_id, month(observed_at) AS month, year(observed_at) AS year, temperature
           FROM (""" + VALID_STATION_READINGS_SQL + """) WHERE observed_at IS NOT NULL),
n AS (SELECT station_id, month, avg(temperature) AS normal FROM v WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL)
SELECT year::INTEGER AS year, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations,
       avg(temperature) AS avg_temp, round(avg(normal), 9) AS avg_normal, round(avg(temperature) - avg(normal), 9) AS anomaly
FROM v JOIN n USING (station_id, month) GROUP BY year
"""


def climate_anomaly_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperature departure from each station's 1961 to 1990 monthly normals."""
    return st.climate_anomaly_by_year(decode_station_lines(read_table(spark, tables_dir, LINES)))
