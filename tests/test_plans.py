"""Scale properties of the plans: pushed filters, pruned partitions and columns."""

from __future__ import annotations

from aerolith.operators import weather as wx
from aerolith.plans import weather_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_cutoff_reaches_the_scan(spark, tables):
    obs = spark.read.parquet(f"{tables}/weather_obs.parquet")
    plan = plan_text(wx.area_week_avg(obs))
    assert "GreaterThanOrEqual(updated_date,2024-01-24T00:00)" in plan
    assert "ReadSchema: struct<zip_code:string,city:string,temperature:float,updated_date:timestamp_ntz>" in plan


def test_day_partitioned_report_prunes_days(spark, tables):
    by_day = weather_reports.observations_by_day(spark, tables)
    plan = plan_text(wx.lookback_filter_by_day(by_day).groupBy("zip_code").count())
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan and ">= 2024-01-24)" in plan


def test_reports_aggregate_before_the_shuffle(spark, tables):
    obs = spark.read.parquet(f"{tables}/weather_obs.parquet")
    plan = plan_text(wx.latest_area_temperature(obs))
    assert "partial_max" in plan and "SortAggregate" not in plan


def test_stored_latest_times_spare_the_readings_a_shuffle(spark, tables, tmp_path):
    obs = spark.read.parquet(f"{tables}/weather_obs.parquet")
    wx.latest_area_times(obs).write.parquet(str(tmp_path / "latest"))
    plan = plan_text(wx.latest_area_temperature(obs, spark.read.parquet(str(tmp_path / "latest"))))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_day_reaches_the_scan(spark, tables):
    plan = plan_text(wx.daily_area_avg(spark.read.parquet(f"{tables}/weather_obs.parquet")))
    assert "GreaterThanOrEqual(updated_date," in plan and "LessThan(" in plan
