"""Tokenisers, word statistics and line indexing on hand-built lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolith.functions import text as tx
from aerolith.operators import words as wd

# Made-up text lines covering blank, indented, rule and marker lines.
LINES = [
    ("a.txt", 1, "Hadoop hadoop  Java java,"),
    ("a.txt", 2, ""),
    ("a.txt", 3, "   "),
    ("a.txt", 4, "  indented\tline  "),
    ("a.txt", 5, "===== rule"),
    ("a.txt", 6, "Part One starts"),
    ("a.txt", 7, "x\ry"),
    ("a.txt", 8, "Part Two ends"),
    ("b.txt", 1, "naïve ÉCOLE 東京"),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def tokens_of(spark, fn, text):
    return spark.createDataFrame([(text,)], "line string").select(fn(F.col("line")).alias("t")).first().t


def test_whitespace_tokens_keep_empty_token_rules(spark):
    assert tokens_of(spark, tx.whitespace_tokens, "") == [""]
    assert tokens_of(spark, tx.whitespace_tokens, "   ") == []
    assert tokens_of(spark, tx.whitespace_tokens, "  a\tb  ") == ["", "a", "b"]
    assert tokens_of(spark, tx.whitespace_tokens, "a b") == ["a b"]


def test_space_and_delimiter_tokens_differ(spark):
    assert tokens_of(spark, tx.space_tokens, " a\tb  c \t") == ["a\tb", "c"]
    assert tokens_of(spark, lambda c: tx.delimiter_tokens(c, " \t"), " a\tb  c \t") == ["a", "b", "c"]
    assert tokens_of(spark, lambda c: tx.delimiter_tokens(c, "|"), "Action||Drama|") == ["Action", "Drama"]


def test_code_points_keep_surrogate_pairs(spark):
    assert tokens_of(spark, tx.code_points, "a😀é") == ["a", "😀", "é"]


def test_word_count_sums_to_token_total(spark):
    df = lines_df(spark)
    counts = {r.word: r["count"] for r in wd.word_count(df).collect()}
    total = wd.tokens(df).count()
    assert sum(counts.values()) == total
    assert counts[""] == 2  # the empty line and the indented line
    assert counts["Hadoop"] == 1 and counts["hadoop"] == 1 and counts["java,"] == 1


def test_term_count_is_exact_not_case_folded(spark):
    got = {r.word: r["count"] for r in wd.term_count(lines_df(spark)).collect()}
    assert got == {"Hadoop": 2, "Java": 1}


def test_frequent_words_keeps_the_threshold(spark):
    rows = [("f", i, "w") for i in range(1, 4)] + [("f", 10, "v")]
    got = {r.word for r in wd.frequent_words(lines_df(spark, rows), 3).collect()}
    assert got == {"w"}


def test_weighted_char_count_lowercases_and_sorts(spark):
    rows = [("f", i, "Ab a\tb") for i in range(1, 4)]
    got = [(r.char, r.total) for r in wd.weighted_char_count(lines_df(spark, rows), 2).collect()]
    assert got == [("\t", 3), ("a", 6), ("b", 6)]


def test_content_index_and_sections(spark):
    df = lines_df(spark)
    idx = {(r.file_name, r.line_no): r.idx for r in wd.content_line_index(df).collect()}
    assert (("a.txt", 2) not in idx) and (("a.txt", 5) not in idx)
    assert idx[("a.txt", 3)] == 1 and idx[("a.txt", 6)] == 3 and idx[("a.txt", 8)] == 5
    sections = {r.file_name: r.n_lines for r in wd.section_line_count(df, overhead=1).collect()}
    assert sections == {"a.txt": 1, "b.txt": None}


def test_reversed_markers_give_negative_count(spark):
    rows = [("r", 1, "Part Two"), ("r", 2, "x"), ("r", 3, "Part One")]
    got = wd.section_line_count(lines_df(spark, rows), overhead=0).first().n_lines
    assert got == -2
