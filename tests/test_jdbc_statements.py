"""The SQL the JDBC import and keyed export send (no database is needed)."""

from __future__ import annotations

import pytest

from aerolith.sinks.jdbc import jdbc_update_export, merge_statement
from aerolith.sources.jdbc import bounds_query, extract_query


def test_extract_query_filters_on_an_unselected_column():
    q = extract_query("stocks", ["id", "symbol", "open_price"], "low_price < 100", "id")
    assert q == "(SELECT id, symbol, open_price FROM stocks WHERE low_price < 100) q"
    assert extract_query("stocks", ["symbol"], None, "id") == "(SELECT symbol, id FROM stocks) q"
    assert bounds_query("stocks", "id") == "(SELECT MIN(id) AS lo, MAX(id) AS hi FROM stocks) b"


def test_merge_only_updates_matched_rows():
    sql = merge_statement("stocks", "stocks_staging", "id", ["high_price"])
    assert sql == ("MERGE INTO stocks t USING stocks_staging s ON t.id = s.id "
                   "WHEN MATCHED THEN UPDATE SET high_price = s.high_price")
    assert "INSERT" not in sql


def test_duplicate_staged_keys_are_refused_before_writing(spark):
    staged = spark.createDataFrame([(1, 2.0), (1, 3.0)], "id long, high_price double")
    with pytest.raises(ValueError):
        jdbc_update_export(staged, "jdbc:none:unused", "stocks", "id", ["high_price"])
