"""Licences recognised by the digest of a canonical text.

Case, punctuation, white space, copyright lines and spelling variants do not change
what a licence says, so they are normalised away. Entire texts are then joined with
the digests of known licences: one equality join, whatever the number of either.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Spellings that count as the same word in a licence.
SAME_WORDS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "centre": "center",
    "favour": "favor",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "whilst": "while",
    "wilful": "willful",
}
#: Words written in two parts that count as one.
SAME_PHRASES = {
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}

_WORD = re.compile(r"[^\W_]+")
_NOTICE = re.compile(r"[\s/*#;-]*(?:copyright\b(?!\s+(?:notice|holder))|\(c\)|©|all rights reserved)")


def canonical_line(line: str) -> str:
    """The words of a line in lower case and common spelling; none of a copyright line."""
    line = line.lower()
    if _NOTICE.match(line):
        return ""
    plain = " ".join([SAME_WORDS.get(word, word) for word in _WORD.findall(line)])
    for phrase, word in SAME_PHRASES.items():
        if phrase in plain:
            plain = re.sub(rf"\b{phrase}\b", word, plain)
    return plain


def _digest(lines: list[str]) -> bytes | None:
    plain = " ".join(filter(None, lines))
    return blake2b(plain.encode("utf-8", "surrogatepass"), digest_size=20).digest() if plain else None


@F.pandas_udf(BinaryType())
def license_digest(texts: pd.Series) -> pd.Series:
    """Digest of the canonical form of entire texts; null for null and for texts without words."""
    return texts.map(lambda text: _digest([canonical_line(x) for x in text.splitlines()]), na_action="ignore")


def known_digests(known: DataFrame) -> DataFrame:
    """Digests of licences (license, text). A text listed under several names keeps the
    first in the alphabet."""
    digests = known.select("license", license_digest("text").alias("digest")).where("digest is not null")
    return digests.groupBy("digest").agg(F.min("license").alias("license"))


def match_licenses(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose entire ``text`` is a known licence (license, text), with
    ``license`` added or replaced."""
    digests = known_digests(known).withColumnRenamed("digest", "_digest")
    return texts.drop("license").withColumn("_digest", license_digest("text")).join(digests, "_digest").drop("_digest")


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            lines = [canonical_line(line) for line in text.splitlines()]
            rows += [(doc_id, i, _digest([line])) for i, line in enumerate(lines, 1) if line]
            if len(lines) > 1:
                rows.append((doc_id, 0, _digest(lines)))
        yield pd.DataFrame(rows, columns=["doc_id", "line_no", "digest"])


def find_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Known licences (license, text) in documents (doc_id, text), as the whole document
    or as a line of its own.

    Returns one row per find: doc_id, line_no (from 1, or 0 for a whole document of
    several lines) and license. Null and empty texts hold none; repeated documents are
    each reported.
    """
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    units = texts.mapInPandas(_units, "doc_id long, line_no int, digest binary")
    return units.join(known_digests(known), "digest").select("doc_id", "line_no", "license")
