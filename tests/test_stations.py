"""Fixed-width station decoding and statistics on hand-built records."""

from __future__ import annotations

from aerolith.operators import stations as st


# Made-up fixed-width records, some deliberately broken (no sign, short, bad date).
def record(usaf="012345", wban="99999", when="192901011200", temp="+0123", quality="1", tail=""):
    line = "0000" + usaf + wban + when
    line = line.ljust(87, "9") + temp + quality + tail
    return line


def parse(spark, lines):
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    return {r.line_no: r for r in st.station_record_parse(df).collect()}


def test_decode_fields_and_flags(spark):
    got = parse(spark, [
        record(),
        record(temp="+9999", quality="9"),
        record(temp="00123"),
        record()[:80],
        record(temp="-0050", quality="2", tail="EXTRA SECTION\r"),
        record(when="192913011200"),
    ])
    ok = got[1]
    assert (ok.station_id, ok.year, ok.temperature, ok.quality) == ("012345-99999", 1929, 12.3, 1)
    assert ok.observed_at.isoformat() == "1929-01-01T12:00:00"
    assert not ok.malformed and not ok.missing
    assert got[2].missing and got[2].temperature == 999.9
    assert got[3].malformed and got[3].temperature is None
    assert got[4].malformed and got[4].station_id is None and got[4].year is None
    assert got[5].temperature == -5.0 and got[5].quality == 2
    assert got[6].observed_at is None and got[6].year == 1929


def test_yearly_mean_is_exact_over_tenths(spark):
    lines = [record(when="193001010000", temp=t) for t in ("+0001", "+0002", "-0001")]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "src_file string, line_no long, line string")
    row = st.yearly_avg_temperature(st.decode_station_lines(df)).first()
    assert row.year == 1930 and row.n == 3 and abs(row.avg_temp - 0.2 / 3) < 1e-12


def test_yearly_max_lists_every_station_of_the_year(spark):
    lines = [
        record(usaf="000002", when="195001010000", temp="+0100"),
        record(usaf="000001", when="195001010000", temp="+0050"),
        record(usaf="000003", when="195001010000", temp="+0300", quality="3"),
    ]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "src_file string, line_no long, line string")
    row = st.yearly_max_temperature(st.decode_station_lines(df)).first()
    assert row.temperature == 10.0
    assert row.stationId == "[000001-99999, 000002-99999]"


def test_quality_summary_counts(spark):
    lines = [record(), record(temp="+9999", quality="9"), record(temp="00123"), record(quality="2"), "short"]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "src_file string, line_no long, line string")
    rows = {(r.station_id, r.year): r for r in st.station_quality_summary(st.decode_station_lines(df)).collect()}
    main = rows[("012345-99999", 1929)]
    assert (main.n_lines, main.n_valid, main.n_missing, main.n_malformed, main.n_bad_quality) == (4, 1, 1, 1, 1)
    assert rows[(None, None)].n_malformed == 1


def test_coverage_gaps_list_missing_years_inside_each_span(spark):
    lines = [
        record(usaf="000001", when="190001010000"),
        record(usaf="000001", when="190301010000"),
        record(usaf="000001", when="190201010000", quality="3"),
        record(usaf="000002", when="195001010000"),
    ]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "src_file string, line_no long, line string")
    got = sorted((r.station_id, r.year) for r in st.coverage_gaps(st.decode_station_lines(df)).collect())
    assert got == [("000001-99999", 1901), ("000001-99999", 1902)]
