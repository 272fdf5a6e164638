"""Comparison of a DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "zip_list", "api_responses", "weather_msgs", "weather_obs", "station_lines", "text_lines",
    "members", "page_visits", "movies", "ratings", "staff_records", "stock_quotes",
]


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.5g}")
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got, want = as_bag(df.collect()), as_bag(duck_rows(tables_dir, sql))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
