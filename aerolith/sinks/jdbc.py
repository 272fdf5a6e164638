"""Keyed update export to a relational table over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def jdbc_update_export(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    columns: Sequence[str],
    splits: int = 4,
    properties: dict[str, str] | None = None,
) -> None:
    """Update rows of ``table`` whose ``key`` matches a staged record; never insert.

    Staged keys must be unique (checked before anything is written). Records are
    written in ``splits`` parallel tasks to a staging table, then one
    ``MERGE ... WHEN MATCHED THEN UPDATE`` applies them in the database.
    """
    dupes = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"staged records repeat key {dupes[0][0]!r}")
    props = dict(properties or {})
    staging = f"{table}_staging"
    df.select(key, *columns).repartition(splits).write.jdbc(url, staging, mode="overwrite", properties=props)
    merge = merge_statement(table, staging, key, columns)
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, _java_props(jvm, props))
    try:
        statement = conn.createStatement()
        statement.executeUpdate(merge)
        statement.executeUpdate(f"DROP TABLE {staging}")
    finally:
        conn.close()


def _java_props(jvm, props: dict[str, str]):
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    return jprops


def merge_statement(table: str, staging: str, key: str, columns: Sequence[str]) -> str:
    """The keyed update: matched rows take the staged values; nothing is inserted."""
    sets = ", ".join(f"{c} = s.{c}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets}"
    )
