"""Forecasts, recommendations, sessions, normals, the curated table and repair of the
ingest, on rows worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolith.functions.station import decode_station_lines
from aerolith.operators import forecast as fc
from aerolith.operators import recommend
from aerolith.operators.logs import node_log_report, parse_events
from aerolith.operators.nearest import nearest_site
from aerolith.operators.recommend import liked_by_enough, liked_together, similar_movies
from aerolith.operators.reconcile import missing_readings, reconcile_stages
from aerolith.operators.sessions import visit_sessions
from aerolith.operators.staff import department_payroll
from aerolith.operators.stations import climate_anomaly_by_year
from aerolith.operators.weather import curated_observations, region_daily_weather
from aerolith.operators.words import file_keywords
from aerolith.plans import audience_jobs, weather_reports
from aerolith.session import run_dir
from aerolith.sinks.catalog import observation_append

OBS = "zip_code string, city string, temperature float, updated_date timestamp_ntz"


def at(text):
    return dt.datetime.fromisoformat(text)


def falling_temperatures(spark):
    """Forty ZIPs that cool by a degree a day, with noise."""
    rng = random.Random(2)
    rows = [
        (f"{z:05d}", "x", 60 + z % 9 - day + rng.gauss(0, 2), at("2024-01-01") + dt.timedelta(days=day, hours=h))
        for z in range(40) for day in range(30) for h in (3, 15)
    ]
    return spark.createDataFrame(rows + [("99999", "x", 50.0, at("2023-12-25")), ("88888", "x", None, at("2024-01-02"))], OBS)


def test_forecast_beats_the_seven_day_mean(spark):
    obs, day = falling_temperatures(spark), dt.date(2024, 1, 30)
    errors = fc.forecast_errors(fc.daily_sums(obs, "2024-01-31"), day).first()
    assert errors.n_zips == 40 and errors.forecast_error < errors.recent_mean_error / 2


def test_forecast_knows_nothing_of_its_day(spark):
    obs, day = falling_temperatures(spark), dt.date(2024, 1, 28)
    changed = obs.withColumn("temperature", F.when(F.col("updated_date") >= F.lit(at("2024-01-28")), 500.0).otherwise(F.col("temperature")))
    results = [{tuple(r) for r in fc.forecast_day(fc.daily_sums(o, until), day).select("zip_code", "n_readings", F.round("forecast", 9)).collect()}
               for o, until in ((obs, "2024-01-28"), (changed, "2024-01-28"), (changed, "2024-02-05"))]
    assert results[0] == results[1] == results[2] and len(results[0]) == 41
    assert all(r[2] is not None for r in results[0]) and dict((r[0], r[1]) for r in results[0])["99999"] == 1


def test_forecast_of_an_empty_table_is_empty(spark):
    daily = fc.daily_sums(spark.createDataFrame([], OBS), "2024-01-31")
    assert fc.forecast_day(daily, dt.date(2024, 1, 31)).count() == 0
    assert fc.forecast_errors(daily, dt.date(2024, 1, 30)).first().forecast_error is None


@pytest.mark.parametrize("tile", [3, 1000])
def test_pairs_of_long_like_lists_match_brute_force(spark, tile):
    rng = random.Random(4)
    likes = {(u, rng.randint(0, 40)) for u in range(12) for _ in range(30 if u == 0 else 6)}
    want = Counter(
        pair for u in range(12) for pair in itertools.combinations(sorted(m for v, m in likes if v == u), 2)
    )
    found = liked_together(spark.createDataFrame(sorted(likes), "user_id long, movie_id long"), tile).collect()
    assert {(r.a, r.b): r.n_both for r in found} == want and len(found) == len(want)


def test_similarity_ranks_and_ties(spark):
    liked = {1: "abcdef", 2: "abcdef", 3: "abcde", 4: "abcdeghij", 5: "abcd"}
    rows = [(ord(u), m, 4) for m, users in liked.items() for u in users] + [(97, 1, 5), (98, 1, 1), (97, 5, None), (120, 1, 3)]
    found = similar_movies(spark.createDataFrame(rows, "user_id long, movie_id long, rating int"), k=2)
    got = sorted((r.movie_id, r.rank, r.similar_id, r.n_both, round(r.similarity, 4)) for r in found.collect())
    assert got == [(1, 1, 2, 6, 1.0), (1, 2, 3, 5, 0.8333), (2, 1, 1, 6, 1.0), (2, 2, 3, 5, 0.8333),
                   (3, 1, 1, 5, 0.8333), (3, 2, 2, 5, 0.8333), (4, 1, 3, 5, 0.5556), (4, 2, 1, 5, 0.5)]


def test_movies_liked_together_are_found_without_all_pairs_of_busy_members(spark, monkeypatch):
    rng = random.Random(3)
    likes = {(u, m) for u in range(3) for m in range(100) if rng.random() < 0.9}
    likes |= {(u, m) for u in range(3, 60) for m in rng.sample(range(100), 6)} | {(u, m) for u in range(60, 64) for m in (7, 8, 9)}
    paired = []

    def counted(kept):
        paired.append(sum(n * (n - 1) // 2 for n in Counter(r.user_id for r in kept.collect()).values()))
        return liked_together(kept)

    monkeypatch.setattr(recommend, "liked_together", counted)
    frame = spark.createDataFrame(sorted(likes), "user_id long, movie_id long")
    fans = {m: {u for u, x in likes if x == m} for m in range(100)}
    for least in (1, 2, 5):
        wanted = {(a, b, len(fans[a] & fans[b])) for a, b in itertools.combinations(range(100), 2) if len(fans[a] & fans[b]) >= least}
        assert {tuple(r) for r in liked_by_enough(frame, least).collect()} == wanted and wanted
    assert paired[0] > 10000 and paired[2] < 2000


def test_sessions_end_after_more_than_the_gap(spark, tmp_path):
    lines = ["1\tb\t2024-01-01 10:00:00", "1\ta\t2024-01-01 10:00:00", "1\tc\t2024-01-01 10:30:00", "1\td\t2024-01-01 11:00:00.000001",
             "1\td\t2024-01-01 11:00:00.000001", "\tx\t2024-01-01 10:00:00", "two\tx\t2024-01-01 10:00:00", "3\ty\tnever", "4\tz\t1969-12-31 23:59:59"]
    (tmp_path / "visits.txt").write_text("\n".join(lines))
    found = audience_jobs.visit_sessions(spark, str(tmp_path)).orderBy("user_id", "session_no").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, at("2024-01-01 10:00"), at("2024-01-01 10:30"), 3, "a", "c"),
        (1, 2, at("2024-01-01 11:00:00.000001"), at("2024-01-01 11:00:00.000001"), 2, "d", "d"),
        (4, 1, at("1969-12-31 23:59:59"), at("1969-12-31 23:59:59"), 1, "z", "z"),
    ]


def test_a_long_chain_of_visits_is_one_session(spark):
    rows = [(1, "p", at("2024-01-01") + dt.timedelta(minutes=29 * i)) for i in range(200)]
    found = visit_sessions(spark.createDataFrame(rows, "user_id long, page string, visited_at timestamp_ntz")).collect()
    assert [(r.session_no, r.n_visits) for r in found] == [(1, 200)]


def station_line(station, time, tenths):
    return f"0000{station:06d}99999{time}".ljust(87) + f"{tenths:+05d}1"


def test_anomalies_cancel_out_over_the_normal_years(spark):
    rng = random.Random(6)
    lines = [(station_line(s, f"{y}{m:02d}150600", 10 * s + m + rng.randint(-30, 30)),)
             for s in range(1, 5) for y in range(1955, 1995, s) for m in (1, 7)]
    lines += [(station_line(9, "200001150600", 100),)]
    found = climate_anomaly_by_year(decode_station_lines(spark.createDataFrame(lines, "line string"))).collect()
    assert abs(sum(r.anomaly * r.n_readings for r in found if 1961 <= r.year <= 1990)) < 1e-6
    assert 2000 not in {r.year for r in found} and max(r.n_stations for r in found) == 4


def test_curated_rows_have_one_city_per_zip(spark):
    time = at("2024-01-05 10:00:00")
    rows = [("1", "Kelport ", 70.0, time), ("1", "Kelport", 70.0, time), ("1", "kelport", 71.0, time), ("1", None, 72.0, None),
            ("2", "B", 1.0, time), ("2", "A", None, time), ("3", "  ", 5.0, time), ("3", "", 5.0, time)]
    found = curated_observations(spark.createDataFrame(rows, OBS)).collect()
    assert sorted((r.zip_code, r.city, r.temperature, str(r.day)) for r in found if r.city) == [
        ("1", "Kelport", 70.0, "2024-01-05"), ("1", "Kelport", 71.0, "2024-01-05"), ("2", "A", 1.0, "2024-01-05")]
    assert [(r.zip_code, r.temperature) for r in found if r.city is None] == [("3", 5.0)]


def test_another_session_reads_the_curated_view(spark, tables):
    rows = weather_reports.curated_observations(spark, tables).count()
    assert spark.newSession().table("observations").count() == rows > 0


def test_stage_counts_keep_null_zips_and_missing_stages(spark):
    def stage(*rows):
        return spark.createDataFrame([(z, at(t) if t else None) for z, t in rows], "zip_code string, updated_date timestamp_ntz")

    day, next_day = "2024-01-05 23:59:59", "2024-01-06 00:00:00"
    found = reconcile_stages(stage(("1", day), ("1", day), (None, day)), stage(("1", day), ("1", next_day)), stage((None, day), ("1", None)))
    got = {(r.zip_code, r.day.day): tuple(r)[2:] for r in found.collect()}
    assert got == {("1", 5): (2, 1, 0, 1, 1), (None, 5): (1, 0, 1, 1, 0), ("1", 6): (0, 1, 0, 0, 1)}


def test_backfill_appends_once(spark):
    time, later = at("2024-01-05 10:00:00"), at("2024-01-05 11:00:00")
    readings = spark.createDataFrame(
        [(4, "1", "a", 1.0, time), (3, "1", None, None, time), (5, "2", "b", 2.0, time), (6, "1", "a", 3.0, later), (7, None, "c", 4.0, None), (8, "9", "d", 4.0, None)],
        "request_id long, " + OBS)
    landed = spark.createDataFrame([("2", "other", 9.0, time), (None, "c", 4.0, None)], OBS)
    path = run_dir(spark, "t/backfill")
    observation_append(landed, "backfilled", path)
    missing = missing_readings(readings, spark.table("backfilled"))
    assert sorted(r.request_id for r in missing.collect()) == [3, 6, 8]
    assert observation_append(missing.select("zip_code", "city", "temperature", "updated_date"), "backfilled", path) == 3
    again = missing_readings(readings, spark.table("backfilled"))
    assert observation_append(again.select("zip_code", "city", "temperature", "updated_date"), "backfilled", path) == 0


def test_log_lines_that_are_no_event(spark):
    lines = ["2024-01-05 10:00:00 ERROR n1 disk full", "2024-01-05 11:00:00 ERROR n1", "2024-01-05 12:00:00 WARN n1 x", "2024-01-05 12:00:00 INFO N1 x",
             "2024-02-30 10:00:00 ERROR n1 x", "2024-01-05 10:00:00 error n1 x", "2024-01-05 10:00:00 ERROR n1\tx", " 2024-01-05 10:00:00 ERROR n1 x",
             "2024-01-05 10:00:00  ERROR n1", "2024-01-05 10:00:00 ERROR ", "", "2024-01-05 10:00:00 ERROR n1\n"]
    events = parse_events(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert [r.event_at is not None for r in events.collect()] == [True] * 4 + [False] * 8
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in node_log_report(events).collect()) == [
        ("N1", 1, 0, 0, None), ("n1", 3, 2, 1, at("2024-01-05 11:00:00"))]


def test_payroll_of_odd_pay_texts(spark):
    rows = [("A", "Salary", "$90,024.00", "", ""), ("A", "Salary", " 10 ", "", ""), ("A", "Salary", "forty", "", ""), ("A", "Hourly", "1", "$10.5", "20"),
            ("A", "Hourly", "1", "10", "forty"), ("A", "salary", "5", "5", "5"), ("B", "Salary", "", "", "")]
    staff = spark.createDataFrame(rows, "department string, salary_or_hour string, annual_salary string, hourly_rate string, typical_hours string")
    assert sorted(map(tuple, department_payroll(staff).collect())) == [
        ("A", "Hourly", 2, 1, 10920.0, 10920.0), ("A", "Salary", 3, 1, 90034.0, 45017.0), ("A", "salary", 1, 1, None, None), ("B", "Salary", 1, 1, None, None)]


def test_keywords_leave_out_words_of_every_file(spark):
    texts = {"a": "the cat the cat dog", "b": "the dog", "c": "the bird", "d": " "}
    lines = spark.createDataFrame([(f, i, w) for f, t in texts.items() for i, w in enumerate(t.split(" "))], "file_name string, line_no long, line string")
    found = {(r.file_name, r.rank): (r.word, r.n_in_file, r.n_files, r.score) for r in file_keywords(lines).collect()}
    assert found == {("a", 1): ("cat", 2, 1, 2.197225), ("a", 2): ("dog", 1, 2, 0.405465), ("b", 1): ("dog", 1, 2, 0.405465), ("c", 1): ("bird", 1, 1, 1.098612)}


def test_prevailing_condition_of_a_region(spark):
    fields = "region string, fetched_at timestamp_ntz, name string, temp_f float, humidity float, gust_mph float, condition_text string"
    day = at("2024-01-05 10:00:00")
    rows = [("R", day, "a", 1.0, 50.0, None, "Sunny"), ("R", day, "a", None, None, None, "Rain"), ("R", day, None, 3.0, 70.0, None, None), (None, day, "b", 9.0, 1.0, 1.0, "Fog")]
    found = region_daily_weather(spark.createDataFrame(rows, fields)).collect()
    assert [tuple(r)[2:] for r in found] == [(3, 1, 1.0, 3.0, 60.0, None, "Rain")]


def test_nearest_sites_match_brute_force(spark):
    rng = random.Random(9)
    spot = lambda: (rng.choice([rng.uniform(-90, 90), rng.uniform(40, 42)]), rng.choice([rng.uniform(-180, 180), rng.choice([-179.9, 179.9])]))
    places = [(i, m, *spot()) for i in range(60) for m in (1, 2)] + [(99, 1, None, 0.0), (98, 3, 0.0, 0.0)]
    sites = [(f"s{i}", 1 + i % 2, *spot()) for i in range(40)]
    sites += [(f"t{s[0]}", *s[1:]) for s in sites[:20]] + [("none", 1, 0.0, None)]

    def km(a, b):
        (p, q), (r, s) = [[math.radians(x) for x in x] for x in (a, b)]
        return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    kind = "%s, month int, lat double, lon double"
    found = nearest_site(spark.createDataFrame(places, kind % "place_id long"), spark.createDataFrame(sites, kind % "site_id string"), ["month"]).collect()
    want = {(p[0], p[1]): min((km(p[2:], s[2:]), s[0]) for s in sites[:-1] if s[1] == p[1]) for p in places[:-2]}
    assert {(r.place_id, r.month): r.site_id for r in found} == {k: v[1] for k, v in want.items()} and len(found) == len(want)
    assert all(r.distance_km == pytest.approx(want[r.place_id, r.month][0], rel=1e-9, abs=1e-6) for r in found)
