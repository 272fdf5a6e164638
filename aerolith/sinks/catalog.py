"""Catalog tables and views.

Result tables are stored as Parquet at an explicit location below the shared
folder, so they survive the session and any executor that reads them sees the
same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop table ``name`` and rebuild it from ``df`` as Parquet at ``path``.

    Returns the rebuilt table, so later steps read the stored result instead of
    recomputing the query.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def replace_view(spark: SparkSession, name: str, df: DataFrame, temporary: bool = True) -> DataFrame:
    """Name a query for later SQL; a session view unless ``temporary`` is false.

    A persistent view needs a catalog that stores view text; the session view is
    enough for jobs that run in one session.
    """
    if temporary:
        df.createOrReplaceTempView(name)
    else:
        df.createOrReplaceGlobalTempView(name)
        name = f"global_temp.{name}"
    return spark.table(name)


def replace_stored_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view that the catalog stores, so that other sessions and later
    applications on the same catalog can read it. ``query`` may use stored tables only."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def serve_text(spark: SparkSession, name: str, path: str) -> None:
    """Let the table ``name`` (one column ``value``, a row per line) show the text files at
    ``path`` in place of those it showed before, which are left where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} (value STRING) USING text LOCATION '{path}'")


def observation_append(df: DataFrame, name: str, path: str) -> int:
    """Create the Parquet observation table if absent, then append ``df`` to it.

    An empty batch writes nothing. Rows are not deduplicated. Returns the number
    of rows appended.
    """
    spark = df.sparkSession
    staged = df.persist()
    try:
        n = staged.count()
        if n:
            if spark.catalog.tableExists(name):
                staged.write.mode("append").insertInto(name)
            else:
                staged.write.mode("append").format("parquet").option("path", path).saveAsTable(name)
        return n
    finally:
        staged.unpersist()


def avro_table(spark: SparkSession, name: str, ddl_columns: str, path: str) -> str:
    """Create an empty managed table stored as Avro, e.g. ``ddl_columns='year STRING, t INT'``.

    A managed table has no location of its own but lies in its database's folder. The
    table gets a database at ``path``, which should be new, so that it lies in the shared
    folder wherever the warehouse is. Returns the table's full name.
    """
    database = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {_quote(database)} LOCATION '{path}'")
    spark.sql(f"CREATE TABLE {_quote(database)}.{_quote(name)} ({ddl_columns}) USING {AVRO_FORMAT}")
    return f"{database}.{name}"


def day_partitioned_table(
    df: DataFrame, name: str, path: str, day_col: str = "day", within_day: str = "updated_date"
) -> DataFrame:
    """Store ``df`` as a Parquet table partitioned by ``day_col`` and return it.

    Rows are range-partitioned by ``(day_col, within_day)`` before the write, so
    each task writes one or a few day folders, and a day holding a large share of
    the rows is split over several tasks instead of one.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    (
        df.repartitionByRange(F.col(day_col), F.col(within_day))
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(day_col)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)
