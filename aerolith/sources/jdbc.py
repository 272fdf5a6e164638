"""Parallel extract from a relational table over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_import(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    where: str | None = None,
    split_column: str = "id",
    splits: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``columns`` of ``table`` in ``splits`` key-range queries run in parallel.

    The bounds of ``split_column`` come from one ``min``/``max`` query; ``where``
    is sent to the database with every split, so it may use a column that is
    not selected.
    """
    props = dict(properties or {})
    lo, hi = spark.read.jdbc(url, bounds_query(table, split_column), properties=props).first()
    if lo is None:
        lo, hi = 0, 0
    source = extract_query(table, columns, where, split_column)
    df = spark.read.jdbc(
        url, source, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=splits, properties=props,
    )
    return df.select(*columns)


def bounds_query(table: str, split_column: str) -> str:
    """Subquery giving the smallest and largest split key."""
    return f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b"


def extract_query(table: str, columns: Sequence[str], where: str | None, split_column: str) -> str:
    """Subquery each split reads: the chosen columns plus the split key, filtered
    in the database."""
    predicate = f" WHERE {where}" if where else ""
    selected = ", ".join(dict.fromkeys([*columns, split_column]))
    return f"(SELECT {selected} FROM {table}{predicate}) q"
