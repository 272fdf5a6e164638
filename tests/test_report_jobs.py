"""The batch and menu report jobs leave the expected tables and views behind."""

from __future__ import annotations

import pytest

from aerolith.plans import weather_reports as wr
from sql_rows import assert_same_rows, duck_rows


def test_batch_reports_build_tables_views_and_top_ten(spark, tables):
    top = wr.weather_batch_reports(spark, tables)
    assert_same_rows(top, tables, wr.WARMEST_CITIES_SQL)
    assert_same_rows(spark.table("hot_cities"), tables, wr.HOT_CITIES_SQL)
    assert_same_rows(spark.table("city_day_avg"), tables, wr.CITY_DAY_AVG_SQL)
    assert_same_rows(spark.table("well_sampled_areas"), tables, wr.WELL_SAMPLED_AREAS_SQL)


def test_menu_reports_rebuild_each_choice(spark, tables):
    got = {r.choice: (r.result_table, r.n_rows) for r in wr.weather_menu_reports(spark, tables).collect()}
    expected = {
        "1": ("area_history", wr.AREA_HISTORY_SQL),
        "2": ("area_week_avg", wr.AREA_WEEK_AVG_SQL),
        "3": ("hot_areas", wr.HOT_AREAS_SQL),
    }
    for choice, (table, sql) in expected.items():
        assert got[choice] == (table, len(duck_rows(tables, sql)))
    assert_same_rows(spark.table("hot_areas"), tables, wr.HOT_AREAS_SQL)


def test_unknown_menu_choice_is_refused(spark, tables):
    with pytest.raises(ValueError):
        wr.run_menu_choice(spark, tables, "9")
