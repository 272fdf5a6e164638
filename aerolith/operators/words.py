"""Word and character statistics over a table of text lines.

Input rows are ``(file_name, line_no, line)``, one per line. Tokens are made by
the tokenisers of ``aerolith.functions.text`` and exploded to one row per token;
every count is a ``groupBy`` aggregate, which Spark combines on the map side,
so a very frequent token (the empty token of blank lines, say) never lands as
raw rows on one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions import text as tx
from aerolith.operators.sequence import dense_position

LINE_KEY = ["file_name", "line_no"]


def token_rows(lines: DataFrame, tokenizer=tx.whitespace_tokens, line_col: str = "line") -> DataFrame:
    """One row per token: ``file_name, line_no, pos, token`` (``pos`` 0-based)."""
    return lines.select(
        *LINE_KEY, F.posexplode(tokenizer(F.col(line_col))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def tokens(lines: DataFrame, tokenizer=tx.whitespace_tokens, line_col: str = "line") -> DataFrame:
    """One row per token, as the single column ``word``."""
    return lines.select(F.explode(tokenizer(F.col(line_col))).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word, count`` per distinct word (case-sensitive)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame) -> DataFrame:
    """Count of each white-space separated token; the empty token included."""
    return count_words(tokens(lines))


def delimited_word_count(lines: DataFrame, delimiters: str = " \t") -> DataFrame:
    """Count of tokens split at any of ``delimiters``, empty pieces dropped."""
    return count_words(tokens(lines, lambda c: tx.delimiter_tokens(c, delimiters)))


def term_count(
    lines: DataFrame,
    terms: Sequence[str] = ("Hadoop", "Java"),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Counts of the listed terms only, after replacing exact alias tokens.

    Matching is exact (no case folding). Tokens are filtered before the shuffle,
    so only candidate terms are aggregated.
    """
    aliases = {"hadoop": "Hadoop"} if aliases is None else dict(aliases)
    words = tokens(lines)
    if aliases:
        lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        words = words.select(F.coalesce(F.element_at(lookup, F.col("word")), F.col("word")).alias("word"))
    return count_words(words.where(F.col("word").isin(list(terms))))


def frequent_words(lines: DataFrame, min_count: int = 25) -> DataFrame:
    """Words whose count is at least ``min_count``."""
    return word_count(lines).where(F.col("count") >= min_count)


def distinct_word_count(lines: DataFrame, label: str = "result") -> DataFrame:
    """One row ``(label, n_words)``: the exact number of distinct tokens."""
    return tokens(lines).agg(F.count_distinct("word").alias("n_words")).select(
        F.lit(label).alias("label"), "n_words"
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact token count and HyperLogLog++ estimate of the vocabulary size.

    ``rsd`` 0.01 keeps the estimate within 2% about 95% of the time; the sketch
    is a fixed-size aggregation buffer however large the text is.
    """
    return tokens(lines).agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("word", rsd).alias("approx_words"),
    )


def weighted_char_count(lines: DataFrame, threshold: int = 30) -> DataFrame:
    """For words counted more than ``threshold`` times (split at single spaces),
    add the word's count to each of its code points, lower-cased one by one.

    A lone code point stays one: a capital sigma has no word end to heed, and of the two
    that Java makes of U+0130 the first, ``i``, is kept. So the totals add up to the sum of
    count times length over the words. Returns ``char, total`` sorted by code point.
    """
    counts = count_words(tokens(lines, tx.space_tokens)).where(F.col("count") > threshold)
    chars = counts.select(
        F.explode(tx.code_points(F.col("word"))).alias("char"), F.col("count")
    )
    lower = F.substring(F.lower("char"), 1, 1).alias("char")
    return chars.groupBy(lower).agg(F.sum("count").alias("total")).orderBy("char")


def content_lines(lines: DataFrame, drop_prefix: str = "===") -> DataFrame:
    """Lines that are not empty and do not start with ``drop_prefix``.

    Lines of white space only are content and stay.
    """
    return lines.where((F.length("line") > 0) & ~F.col("line").startswith(drop_prefix))


def content_line_index(lines: DataFrame, drop_prefix: str = "===", carry: Sequence[str] = ()) -> DataFrame:
    """Gap-free 0-based index of each content line within its file, in line order.

    Only the keys (and any ``carry`` columns) travel through the shuffle, not the
    line text.
    """
    kept = content_lines(lines, drop_prefix).select("file_name", "line_no", *carry)
    return dense_position(kept, ["file_name"], "line_no", "idx")


def section_line_count(
    lines: DataFrame, start: str = "Part One", end: str = "Part Two", overhead: int = 6
) -> DataFrame:
    """Per file: index of the first content line starting with ``end`` minus that
    of the first starting with ``start``, minus ``overhead``.

    Null when a file lacks either marker; negative when the markers are reversed.
    Every file appears, also one without content lines.
    """
    flagged = lines.withColumns(
        {"_is_start": F.col("line").startswith(start), "_is_end": F.col("line").startswith(end)}
    )
    idx = content_line_index(flagged, carry=("_is_start", "_is_end"))
    marks = idx.groupBy("file_name").agg(
        F.min(F.when(F.col("_is_start"), F.col("idx"))).alias("_s"),
        F.min(F.when(F.col("_is_end"), F.col("idx"))).alias("_e"),
    )
    files = lines.select("file_name").distinct()
    return files.join(marks, "file_name", "left").select(
        "file_name", (F.col("_e") - F.col("_s") - F.lit(overhead)).cast("long").alias("n_lines")
    )


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each file, by tf-idf.

    A word's ``score`` is how often it occurs in the file times the logarithm of the share
    of files, among those with words, that lack it: ln(files / files with the word). Words
    that score 0, such as those of every file, are left out. Ties go to the smaller word.
    Returns ``file_name, rank, word, n_in_file, n_files, score``.
    """
    words = lines.select("file_name", F.explode(tx.whitespace_tokens(F.col("line"))).alias("word")).where("word <> ''")
    counts = words.groupBy("file_name", "word").agg(F.count("*").alias("n_in_file"))
    files = words.agg(F.count_distinct("file_name")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    telling = spread.where(F.col("n_files") < files)
    score = F.round(F.col("n_in_file") * F.log(F.lit(files) / F.col("n_files")), 6)
    scored = counts.join(telling, "word").withColumn("score", score).where("score > 0")
    order = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("file_name", "rank", "word", "n_in_file", "n_files", "score")
