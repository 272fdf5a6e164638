"""Writers, readers and catalog steps: round trips and file layouts."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F
from aerolith.session import run_dir
from aerolith.sinks import files as sk


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def read_lines(folder):
    out = []
    for name in sorted(glob.glob(os.path.join(_local(folder), "**", "part-*"), recursive=True)):
        with open(name, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_delimited_round_trip_keeps_empty_token(spark):
    df = spark.createDataFrame([("", 2), ("a'b\"c", 1), ("x y", 3)], "word string, count long")
    out = run_dir(spark, "t/delimited")
    sk.delimited_sink(df, out)
    assert sorted(read_lines(out)) == sorted(["\t2", "a'b\"c\t1", "x y\t3"])
    back = sk.read_delimited(spark, out, [("word", "string"), ("count", "bigint")])
    assert sorted(back.collect()) == sorted(df.collect())


def test_header_csv_quotes_only_where_needed(spark):
    df = spark.createDataFrame([(1, "A|B", 5, 'Say "hi"\tnow'), (2, "C", 5, " padded ")],
                               "movie_id long, genre string, rating int, title string")
    out = run_dir(spark, "t/header")
    sk.header_csv_sink(df.coalesce(1), out, header=("movieId", "genres", "rating", "title"))
    lines = read_lines(out)
    assert lines[0] == "movieId\tgenres\trating\ttitle"
    assert lines[1] == '1\tA|B\t5\t"Say ""hi""\tnow"'
    assert lines[2] == "2\tC\t5\t padded "


def test_hash_shards_hold_each_key_once_sorted(spark):
    words = spark.createDataFrame([(w, i) for i, w in enumerate("delta alpha echo bravo charlie".split())], "word string, count long")
    out = run_dir(spark, "t/shards")
    sharded = sk.hash_sharded_sink(words, out, "word", 2)
    seen = []
    for shard in (0, 1):
        lines = read_lines(os.path.join(out, f"shard={shard}"))
        keys = [ln.split("\t")[0] for ln in lines]
        assert keys == sorted(keys)
        seen += keys
    assert sorted(seen) == sorted(r.word for r in words.collect())
    again = {r.word: r.shard for r in sk.hash_sharded_sink(words, out + "2", "word", 2).collect()}
    assert again == {r.word: r.shard for r in sharded.collect()}


def test_range_split_descending_within_bucket(spark):
    years = spark.createDataFrame([(y, float(y)) for y in (1925, 1929, 1930, 1931, 1901)], "year int, v double")
    out = run_dir(spark, "t/split")
    sk.range_split_sink(years, out, "year", [1930])
    below = [int(x.split("\t")[0]) for x in read_lines(os.path.join(out, "bucket=0"))]
    above = [int(x.split("\t")[0]) for x in read_lines(os.path.join(out, "bucket=1"))]
    assert below == [1929, 1925, 1901] and above == [1931, 1930]


def test_named_file_sink_renames_sorted_parts(spark):
    df = spark.range(10).select(F.col("id").alias("k")).orderBy(F.col("k").desc())
    out = run_dir(spark, "t/named")
    targets = sk.named_file_sink(df, out, "Sorted")
    assert all(os.path.basename(t).startswith("Sorted") for t in targets)
    lines = []
    for t in targets:
        with open(_local(t), encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    assert lines == [str(i) for i in range(9, -1, -1)]


def test_avro_schema_file_must_exist(spark):
    missing = run_dir(spark, "t/avro") + "/no_schema.avsc"
    try:
        sk.avro_schema_from_file(spark, missing)
    except Exception:
        return
    raise AssertionError("a missing schema file must fail")
