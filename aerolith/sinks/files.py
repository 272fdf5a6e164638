"""File writers: raw delimited text, headed CSV, tuple text, Avro and layouts.

Raw delimited text is written with the text writer, not the CSV writer: the CSV
writer would quote values holding quotes and trim spaces, and an empty token
must come back as an empty field.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _as_text(df: DataFrame, sep: str) -> DataFrame:
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def delimited_sink(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write raw values joined by ``sep``, one LF-ended line per row; nulls as ''."""
    _as_text(df, sep).write.mode(mode).option("lineSep", "\n").text(path)


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], sep: str = "\t"
) -> DataFrame:
    """Read lines written by ``delimited_sink`` back into typed columns.

    ``columns`` lists ``(name, spark_type)`` pairs. Fields are split at ``sep``;
    the last field takes the rest of the line, so only the final column may
    itself contain the separator. Empty non-string fields read as null.
    """
    n = len(columns)
    parts = F.split(F.col("value"), _regex_literal(sep), n)
    cols = [
        parts[i].alias(name)
        if kind == "string"
        else F.nullif(parts[i], F.lit("")).cast(kind).alias(name)
        for i, (name, kind) in enumerate(columns)
    ]
    return spark.read.option("lineSep", "\n").text(path).select(*cols)


def _regex_literal(sep: str) -> str:
    return "".join("\\u%04X" % ord(c) for c in sep)


def header_csv_sink(
    df: DataFrame, path: str, header: Sequence[str] | None = None, sep: str = "\t", mode: str = "overwrite"
) -> None:
    """Write a header of column names, then rows; quote fields holding the
    separator, a quote or a line break, doubling inner quotes; LF line ends.

    ``header`` renames the columns in the written file only.
    """
    out = df.toDF(*header) if header else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def tuple_text_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write each two-column row as ``(key,value)``."""
    a, b = df.columns[:2]
    line = F.format_string("(%s,%s)", F.col(a).cast("string"), F.col(b).cast("string"))
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def avro_sink(df: DataFrame, path: str, schema_json: str | None = None, mode: str = "overwrite") -> None:
    """Write Avro records under the given Avro schema, or one derived from ``df``."""
    writer = df.write.mode(mode).format(AVRO_FORMAT)
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def avro_schema_from_file(spark: SparkSession, schema_path: str) -> str:
    """Read an Avro schema file (any Hadoop file system); fail if it is missing.

    The whole file is read as one text value; schema files are a few hundred bytes.
    """
    rows = spark.read.text(schema_path, wholetext=True).collect()
    if not rows:
        raise FileNotFoundError(schema_path)
    text = rows[0][0]
    json.loads(text)
    return text


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro files as a DataFrame, with the schema stored in the files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def hash_sharded_sink(df: DataFrame, path: str, key: str, n: int = 2, sep: str = "\t") -> DataFrame:
    """Put each key in exactly one of ``n`` shard folders, sorted by key within it.

    The shard is Spark's Murmur3 hash of the key modulo ``n`` (the function
    ``repartition(n, key)`` uses), so a key always lands in the same shard for
    the same ``n``. Range partitioning on ``(shard, key)`` lets a large shard be
    written by many tasks; its files are in key order by part number.
    Returns ``df`` with its ``shard`` column.
    """
    sharded = df.withColumn("shard", F.pmod(F.hash(F.col(key)), F.lit(n)).cast("int"))
    laid_out = sharded.repartitionByRange("shard", key).sortWithinPartitions("shard", key)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    laid_out.select("shard", F.concat_ws(sep, *fields).alias("value")).write.mode("overwrite").partitionBy(
        "shard"
    ).option("lineSep", "\n").text(path)
    return sharded


def range_split_sink(
    df: DataFrame, path: str, key: str, bounds: Sequence[int] = (1930,), sep: str = "\t"
) -> DataFrame:
    """Split rows into buckets by fixed bounds of ``key`` (bucket 0 below the
    first bound), one output folder per bucket, descending by key within each.

    Range partitioning on ``(bucket, key)`` spreads a large bucket over several
    sorted files; files of a bucket are in descending key order by part number.
    """
    bucket = F.lit(0)
    for i, b in enumerate(sorted(bounds)):
        bucket = F.when(F.col(key) >= b, F.lit(i + 1)).otherwise(bucket)
    split = df.withColumn("bucket", bucket.cast("int"))
    ordered = split.repartitionByRange(F.col("bucket"), F.col(key).desc()).sortWithinPartitions(
        "bucket", F.col(key).desc()
    )
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    ordered.select("bucket", F.concat_ws(sep, *fields).alias("value")).write.mode("overwrite").partitionBy(
        "bucket"
    ).option("lineSep", "\n").text(path)
    return split


def named_file_sink(df: DataFrame, path: str, name: str, sep: str = "\t") -> list[str]:
    """Write ``df`` (already globally sorted) as text files called ``name``.

    Spark writes the sorted parts into a staging folder it creates below
    ``path``; the parts are then renamed in order to ``name`` (or ``name-00000``,
    ``name-00001``... when there are several). Returns the final file paths.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}/_staging_{name}"
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staged.getFileSystem(conf)
    parts = sorted(
        str(s.getPath().getName()) for s in fs.listStatus(staged) if str(s.getPath().getName()).startswith("part-")
    )
    targets = []
    for i, part in enumerate(parts):
        final = f"{path.rstrip('/')}/{name}" if len(parts) == 1 else f"{path.rstrip('/')}/{name}-{i:05d}"
        fs.rename(jvm.org.apache.hadoop.fs.Path(f"{staging}/{part}"), jvm.org.apache.hadoop.fs.Path(final))
        targets.append(final)
    fs.delete(staged, True)
    return targets
