"""Statistics over decoded fixed-width station records.

Input is the output of ``aerolith.functions.station.decode_station_lines``.
Means are computed from the integer tenths (sum, then one division), so they do
not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.functions.numbers import format_list
from aerolith.functions.station import VALID_QUALITY, decode_station_lines, is_valid_reading

PARSED_COLUMNS = [
    "src_file", "line_no", "station_id", "observed_at", "year", "temperature", "quality", "malformed", "missing",
]


def station_record_parse(lines: DataFrame) -> DataFrame:
    """Decode every line; one row per input row with its flags."""
    return decode_station_lines(lines).select(*PARSED_COLUMNS)


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Signed, not missing readings with quality 0, 1, 4, 5 or 9; duplicates stay."""
    return parsed.where(is_valid_reading())


def yearly_avg_temperature(decoded: DataFrame) -> DataFrame:
    """``year, avg_temp, n`` over every record with a year and a temperature.

    No quality filter: missing readings (999.9) and every quality code count.
    """
    kept = decoded.where(F.col("year").isNotNull() & F.col("temperature").isNotNull())
    agg = kept.groupBy("year").agg(F.sum("raw").alias("_tenths"), F.count(F.lit(1)).alias("n"))
    return agg.select(
        "year", (F.col("_tenths").cast("double") / (F.col("n") * F.lit(10.0))).alias("avg_temp"), "n"
    )


def secondary_sort(decoded: DataFrame) -> DataFrame:
    """Every reading as ``(station_id, temperature, year)``; station ascending,
    temperature descending (nulls last), then year. ``year`` stays four characters.
    """
    return (
        decoded.where(F.col("station_id").isNotNull())
        .select("station_id", "temperature", F.substring("line", 16, 4).alias("year"))
        .orderBy(
            F.col("station_id").asc(), F.col("temperature").desc_nulls_last(), F.col("year").asc()
        )
    )


def distinct_readings(decoded: DataFrame) -> DataFrame:
    """Distinct valid ``(stationId, temperature float, year string)``, sorted."""
    return (
        decoded.where(is_valid_reading())
        .select(
            F.col("station_id").alias("stationId"),
            F.col("temperature").cast("float").alias("temperature"),
            F.substring("line", 16, 4).alias("year"),
        )
        .distinct()
        .orderBy(F.col("stationId").asc(), F.col("temperature").desc(), F.col("year").asc())
    )


def yearly_max_temperature(decoded: DataFrame) -> DataFrame:
    """Per year over valid readings: the maximum temperature (float) and the
    sorted distinct stations reporting that year rendered as ``[a, b]``.

    Readings are first reduced to one row per ``(year, station)``; the per-year
    list is then bounded by the number of stations, not by the readings.
    """
    per_station = (
        decoded.where(is_valid_reading() & F.col("year").isNotNull())
        .groupBy("year", "station_id")
        .agg(F.max("temperature").alias("_max"))
    )
    return (
        per_station.groupBy("year")
        .agg(
            F.max("_max").cast("float").alias("temperature"),
            format_list(F.sort_array(F.collect_list("station_id"))).alias("stationId"),
        )
        .orderBy(F.col("year").desc())
    )


def station_quality_summary(decoded: DataFrame) -> DataFrame:
    """Per ``(station_id, year)``: lines, valid, missing, malformed and rejected-quality counts."""
    missing = F.coalesce(F.col("missing"), F.lit(False))
    accepted = F.coalesce(F.col("quality").isin(*VALID_QUALITY), F.lit(False))
    def as_count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return decoded.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        as_count(is_valid_reading()).alias("n_valid"),
        as_count(missing).alias("n_missing"),
        as_count(F.col("malformed")).alias("n_malformed"),
        as_count(~F.col("malformed") & ~missing & ~accepted).alias("n_bad_quality"),
    )


def yearly_temperature_quantiles(decoded: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per year of valid
    readings; rank error at most ``1 / accuracy`` of the count."""
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    return (
        decoded.where(is_valid_reading() & F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def yearly_extremes(decoded: DataFrame) -> DataFrame:
    """Per station and year over valid readings: the lowest and highest temperature
    and the earliest time each was observed (unknown times last)."""
    valid = decoded.where(is_valid_reading() & F.col("year").isNotNull())
    no_time = F.col("observed_at").isNull().alias("no_time")
    at = F.col("observed_at").alias("at")
    low = F.min(F.struct(F.col("temperature").alias("t"), no_time, at))
    high = F.min(F.struct((-F.col("temperature")).alias("t"), no_time, at))
    agg = valid.groupBy("station_id", "year").agg(low.alias("_lo"), high.alias("_hi"))
    return agg.select(
        "station_id",
        "year",
        F.col("_lo.t").alias("min_temp"),
        F.col("_lo.at").alias("min_at"),
        (-F.col("_hi.t")).alias("max_temp"),
        F.col("_hi.at").alias("max_at"),
    )


def coverage_gaps(decoded: DataFrame) -> DataFrame:
    """Per station, each year between its first and last year with a valid
    reading that has no valid reading itself.

    Years present are reduced to one row per station and year first; each
    station then expands its own year range, and an anti-join keeps the missing
    years, so the work follows the number of station-years, not readings.
    """
    present = (
        decoded.where(is_valid_reading() & F.col("year").isNotNull())
        .select("station_id", "year")
        .distinct()
    )
    spans = present.groupBy("station_id").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    every = spans.select("station_id", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    return every.join(present, ["station_id", "year"], "left_anti")


def monthly_sums(decoded: DataFrame) -> DataFrame:
    """``station_id, month, year, tenths, n`` of valid readings with a time."""
    valid = decoded.where(is_valid_reading() & F.col("observed_at").isNotNull())
    return valid.groupBy("station_id", F.month("observed_at").alias("month"), F.year("observed_at").alias("year")).agg(
        F.sum("raw").alias("tenths"), F.count("*").alias("n")
    )


def monthly_normals(months: DataFrame, first: int = 1961, last: int = 1990) -> DataFrame:
    """``station_id, month, normal``: each station's mean of a calendar month over the years
    ``first`` to ``last``, in degrees."""
    return months.where(F.col("year").between(first, last)).groupBy("station_id", "month").agg(
        (F.sum("tenths") / F.sum("n") / 10).alias("normal")
    )


def station_places(decoded: DataFrame) -> DataFrame:
    """``station_id, lat, lon`` in degrees, from the first valid record of each station.

    Characters 29 to 34 hold the latitude and 35 to 41 the longitude in signed thousandths
    of a degree. Stations whose first record has no readable place are left out.
    """
    first = decoded.where(is_valid_reading()).groupBy("station_id").agg(
        F.min(F.struct("src_file", "line_no", F.substring("line", 29, 13).alias("place"))).alias("first")
    )
    place = F.col("first.place")
    lat, lon = F.substring(place, 1, 6).cast("int") / 1000, F.substring(place, 7, 7).cast("int") / 1000
    readable = first.where(place.rlike("^[+-][0-9]{5}[+-][0-9]{6}$")).select("station_id", lat.alias("lat"), lon.alias("lon"))
    return readable.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def climate_anomaly_by_year(decoded: DataFrame, first: int = 1961, last: int = 1990) -> DataFrame:
    """Yearly departure of valid readings from their station's own monthly normals.

    The normal of a station and calendar month is its mean over the years ``first`` to
    ``last``. Readings without a normal are left out. Returns ``year, n_readings,
    n_stations, avg_temp, avg_normal, anomaly``, every reading weighing the same, so the
    anomalies of the normal years, weighted by their readings, add up to 0.

    Readings are summed up in whole tenths per station and month first; all that follows
    works on these sums. Normals are rounded to nine places
    in the end, so that the order of the sums doesn't show.
    """
    months = monthly_sums(decoded)
    normals = monthly_normals(months, first, last)
    years = months.join(normals, ["station_id", "month"]).groupBy("year").agg(
        F.sum("n").alias("n_readings"), F.count_distinct("station_id").alias("n_stations"),
        (F.sum("tenths") / F.sum("n") / 10).alias("avg_temp"),
        F.round(F.sum(F.col("normal") * F.col("n")) / F.sum("n"), 9).alias("avg_normal"),
    )
    return years.withColumn("anomaly", F.round(F.col("avg_temp") - F.col("avg_normal"), 9))
