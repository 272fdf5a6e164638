"""Word, character and line jobs over the ``text_lines`` table.

``text_lines`` holds one row per line ``(file_name, line_no, line, landed_at)``.
Jobs that must leave files behind write them below the shared folder and return
what they wrote, read back, so the returned rows are exactly the stored ones.

The ``*_SQL`` constants state results in DuckDB SQL over a view ``text_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions import text as tx
from aerolith.operators import words as wd
from aerolith.operators.logs import node_log_report as logs_per_node
from aerolith.operators.logs import parse_events
from aerolith.session import read_table, run_dir
from aerolith.sinks.catalog import replace_table, serve_text
from aerolith.sinks.files import (
    avro_sink,
    delimited_sink,
    hash_sharded_sink,
    read_avro,
    read_delimited,
    tuple_text_sink,
)

LINES = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES).select("file_name", "line_no", "line")


# DuckDB: the same white-space tokenisation as ``whitespace_tokens``.
_TOKENS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed FROM text_lines),
t AS (
  SELECT file_name, line_no,
         CASE WHEN trimmed = '' AND line <> '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]+') END AS toks
  FROM l)
"""

WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every white-space token and write ``word<TAB>count`` lines. The table
    ``word_count`` always shows the latest output."""
    out = run_dir(spark, "word_count")
    delimited_sink(wd.word_count(_lines(spark, tables_dir)), out)
    serve_text(spark, "word_count", out)
    return read_delimited(spark, out, [("word", "string"), ("count", "bigint")])


WHITESPACE_TOKENS_SQL = _TOKENS_SQL + """
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
       unnest(toks) AS token FROM t
"""


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per white-space token with its 0-based position in the line."""
    return wd.token_rows(_lines(spark, tables_dir), tx.whitespace_tokens)


SPACE_TOKENS_SQL = r"""
WITH t AS (
  SELECT file_name, line_no,
         list_filter(string_split(line, ' '), lambda x: regexp_matches(x, '[^\x00-\x20]')) AS toks
  FROM text_lines)
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
       unnest(toks) AS token FROM t
"""


def space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token (tabs stay inside tokens)."""
    return wd.token_rows(_lines(spark, tables_dir), tx.space_tokens)


def word_count_sharded(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Word count written as ``n`` shards, each word in one shard, sorted within it."""
    out = run_dir(spark, "word_count_sharded")
    hash_sharded_sink(wd.word_count(_lines(spark, tables_dir)), out, "word", n)
    back = spark.read.option("lineSep", "\n").text(out)
    parts = F.split(F.col("value"), "\t", 2)
    return back.select(
        parts[0].alias("word"), parts[1].cast("bigint").alias("count"), F.col("shard").cast("int")
    )


TERM_COUNT_SQL = _TOKENS_SQL + """
SELECT word, count(*) AS count FROM (
  SELECT CASE WHEN w = 'hadoop' THEN 'Hadoop' ELSE w END AS word FROM (SELECT unnest(toks) AS w FROM t))
WHERE word IN ('Hadoop', 'Java') GROUP BY word
"""


def term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ``Hadoop`` and ``Java`` after mapping ``hadoop`` to ``Hadoop``."""
    return wd.term_count(_lines(spark, tables_dir))


FREQUENT_WORDS_SQL = WORD_COUNT_SQL + " HAVING count(*) >= 25"


def frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words occurring at least 25 times."""
    return wd.frequent_words(_lines(spark, tables_dir), 25)


DISTINCT_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT 'result' AS label, count(DISTINCT w) AS n_words FROM (SELECT unnest(toks) AS w FROM t)
"""


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact vocabulary size as one row labelled ``result``."""
    return wd.distinct_word_count(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count and approximate vocabulary size."""
    return wd.approx_distinct_words(_lines(spark, tables_dir))


WORD_COUNT_AVRO_SQL = _TOKENS_SQL + """
SELECT word AS key, CAST(count(*) AS INTEGER) AS value FROM (SELECT unnest(toks) AS word FROM t)
GROUP BY word
"""


def word_count_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count written as Avro ``{key: string, value: int}`` records, read back."""
    out = run_dir(spark, "word_count_avro")
    pairs = wd.word_count(_lines(spark, tables_dir)).select(
        F.col("word").alias("key"), F.col("count").cast("int").alias("value")
    )
    schema = (
        '{"type": "record", "name": "WordCount", "fields": '
        '[{"name": "key", "type": "string"}, {"name": "value", "type": "int"}]}'
    )
    avro_sink(pairs, out, schema)
    return read_avro(spark, out)


DELIMITED_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(list_filter(regexp_split_to_array(line, '[ \t]'), lambda x: x <> '')) AS word FROM text_lines)
GROUP BY word
"""


def delimited_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count tokens split at spaces and tabs; write ``word<TAB>count`` lines."""
    out = run_dir(spark, "delimited_word_count")
    delimited_sink(wd.delimited_word_count(_lines(spark, tables_dir)), out)
    return read_delimited(spark, out, [("word", "string"), ("count", "bigint")])


# DuckDB lower-cases U+0130 to one code point; Spark (like Java) gives "i" plus U+0307.
WEIGHTED_CHAR_COUNT_SQL = r"""
WITH w AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(list_filter(string_split(line, ' '), lambda x: regexp_matches(x, '[^\x00-\x20]'))) AS word
    FROM text_lines) GROUP BY word HAVING count(*) > 30)
SELECT ch AS char, CAST(sum(n) AS BIGINT) AS total
FROM (SELECT lower(replace(unnest(regexp_extract_all(word, '(?s).')), chr(304), 'i')) AS ch, n FROM w)
GROUP BY ch ORDER BY ch
"""


def weighted_char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted character totals of frequent words, written as ``(char,total)``."""
    out = run_dir(spark, "weighted_char_count")
    tuple_text_sink(wd.weighted_char_count(_lines(spark, tables_dir), 30), out)
    back = spark.read.option("lineSep", "\n").text(out)
    m = F.regexp_extract
    pattern = r"^\((?s)(.*),(-?[0-9]+)\)$"
    return back.select(
        m("value", pattern, 1).alias("char"), m("value", pattern, 2).cast("bigint").alias("total")
    ).orderBy("char")


CONTENT_LINE_INDEX_SQL = """
SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS idx
FROM text_lines WHERE length(line) > 0 AND NOT starts_with(line, '===')
"""


def content_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free index of content lines per file."""
    return wd.content_line_index(_lines(spark, tables_dir)).select("file_name", "line_no", "idx")


SECTION_LINE_COUNT_SQL = """
WITH i AS (""" + CONTENT_LINE_INDEX_SQL.replace("SELECT file_name, line_no,", "SELECT file_name, line_no, line,") + """),
m AS (SELECT file_name,
             min(idx) FILTER (WHERE starts_with(line, 'Part One')) AS s,
             min(idx) FILTER (WHERE starts_with(line, 'Part Two')) AS e
      FROM i GROUP BY file_name)
SELECT f.file_name, CAST(m.e - m.s - 6 AS BIGINT) AS n_lines
FROM (SELECT DISTINCT file_name FROM text_lines) f LEFT JOIN m USING (file_name)
"""


def section_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content lines between the ``Part One`` and ``Part Two`` markers, less 6."""
    return wd.section_line_count(_lines(spark, tables_dir))


FILE_KEYWORDS_SQL = _TOKENS_SQL + """,
c AS (SELECT file_name, word, count(*) AS n_in_file FROM (SELECT file_name, unnest(toks) AS word FROM t) WHERE word <> '' GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files, (SELECT count(DISTINCT file_name) FROM c) AS n FROM c)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(n_in_file * ln(n / n_files), 6) DESC, word) AS INTEGER) AS rank,
       word, n_in_file, n_files, round(n_in_file * ln(n / n_files), 6) AS score
FROM s WHERE n_files < n QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words most typical of each text file."""
    return wd.file_keywords(_lines(spark, tables_dir))


NODE_LOG_REPORT_SQL = r"""
WITH m AS (SELECT regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) ([A-Z]+) ([^ \t\n\x0B\f\r]+)(?: |$)',
                                 ['seen', 'level', 'node']) AS e FROM text_lines WHERE starts_with(file_name, 'spool/')),
v AS (SELECT try_strptime(e.seen, '%Y-%m-%d %H:%M:%S') AS seen_at, e.level AS level, e.node AS node FROM m)
SELECT node, seen_at::DATE AS day, count(*) AS n_events, count(*) FILTER (WHERE level = 'ERROR') AS n_errors,
       count(*) FILTER (WHERE level = 'WARN') AS n_warnings, max(seen_at) FILTER (WHERE level = 'ERROR') AS last_error_at
FROM v WHERE seen_at IS NOT NULL GROUP BY ALL
"""


def node_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and warnings per node and day from the spooled application logs. Lines that
    are no event are kept in the table ``log_quarantine``."""
    events = parse_events(_lines(spark, tables_dir).where(F.col("file_name").startswith("spool/")))
    other = events.where("event_at is null").select("file_name", "line_no", "line")
    replace_table(other, "log_quarantine", run_dir(spark, "tables/log_quarantine"))
    return logs_per_node(events)
