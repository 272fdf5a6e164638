"""Tokenisers and character splitting, as built-in array expressions.

Three tokenisers are kept apart on purpose, because each job defines words
differently:

* ``whitespace_tokens``: trailing white space removed, then split on runs of
  space, tab, CR, LF, VT and FF. An empty line is one empty token; a line of
  white space only gives none; an indented line starts with an empty token.
* ``delimiter_tokens``: split at each listed character, empty pieces dropped.
* ``space_tokens``: split at single spaces, pieces with no character above
  U+0020 dropped, so tabs stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that count as white space between words.
WHITESPACE_CLASS = "[ \\t\\n\\u000B\\f\\r]"


def whitespace_tokens(line: Column) -> Column:
    """Array of white-space separated tokens of one line (see module notes)."""
    trimmed = F.regexp_replace(line, WHITESPACE_CLASS + "+$", "")
    blank_but_not_empty = (F.length(trimmed) == 0) & (F.length(line) > 0)
    return F.when(blank_but_not_empty, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_CLASS + "+", -1)
    )


def delimiter_tokens(line: Column, delimiters: str = " \t") -> Column:
    """Split at any single character of ``delimiters``, dropping empty pieces."""
    klass = "[" + "".join("\\u%04X" % ord(c) for c in delimiters) + "]"
    return F.array_remove(F.split(line, klass, -1), "")


def space_tokens(line: Column) -> Column:
    """Split at single spaces; keep pieces holding a character above U+0020."""
    return F.filter(F.split(line, " ", -1), lambda piece: piece.rlike("[^\\u0000-\\u0020]"))


def code_points(text: Column) -> Column:
    """Array of the Unicode code points of ``text`` (surrogate pairs stay whole)."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)
