"""Secrets in documents, told from harmless long strings by a random forest.

Wide patterns find long strings that could be a key or token, and values of any kind that
are assigned to a password, key or token or stand as a password in a URL. A random
forest trained on labelled findings removes the false positives: it looks at a
candidate's length, how its characters follow one another, how much of it
dictionary words cover, where the document comes from and the words beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "length", "digits", "upper", "vowels", "class_changes", "distinct_chars", "covered", "symbols",
    "keyword_before", "keyword_after", "assigned", "test_path",
]

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
#: A value with its quotes, or up to the next blank.
_ASSIGNED = re.compile(
    r"""(?i)(?:passw|passphrase|pwd|secret|token|credential|(?:api|access|private|auth)[ _-]?key|(?<![^\W_])key)[\w-]{0,40}"""
    r"""["']?\s{0,9}[:=]\s{0,9}(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"',;]{4,}))|://[^\s/:@]{1,99}:([^\s/@]{4,})@"""
)
_KEYWORD = re.compile(r"(?i)secret|token|passw|pwd|passphrase|credential|api.?key|access.?key|private.?key|auth")
_TEST_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|docs?\b")
_NEIGHBOURS = 40


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.isupper() else 2 if char.islower() else 3


def _coverage(value: str, dictionary: frozenset[str], longest: int) -> float:
    """Share of the characters that dictionary words cover, longest words first."""
    low, at, covered = value.lower(), 0, 0
    while at < len(low):
        size = next((n for n in range(min(longest, len(low) - at), 2, -1) if low[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def _spans(text: str) -> list[tuple[int, int]]:
    """Where assigned values stand, and long strings outside them."""
    assigned = [match.span(match.lastindex) for match in _ASSIGNED.finditer(text)]
    spans, at = list(assigned), 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(assigned) and assigned[at][1] <= start:
            at += 1
        if at == len(assigned) or end <= assigned[at][0]:
            spans.append((start, end))
    return sorted(spans)


def describe(text: str, source: str | None, dictionary: frozenset[str], longest: int) -> Iterator[tuple]:
    """Every candidate of a text: start, end, value and its features."""
    test_path = float(bool(_TEST_PATH.search(source or "")))
    for start, end in _spans(text):
        value = text[start:end]
        kinds = [_kind(c) for c in value]
        before, after = text[max(0, start - _NEIGHBOURS):start], text[end:end + _NEIGHBOURS]
        size = end - start
        yield (
            start, end, value, float(size), kinds.count(0) / size, kinds.count(1) / size,
            sum(c in "aeiouAEIOU" for c in value) / size, sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            len(set(value)) / size, _coverage(value, dictionary, longest), kinds.count(3) / size,
            float(bool(_KEYWORD.search(before))), float(bool(_KEYWORD.search(after))),
            float(before.rstrip(" \"'")[-1:] in ("=", ":") if before else False), test_path,
        )


def find_candidates(documents: DataFrame, dictionary: Iterable[str]) -> DataFrame:
    """Strings of documents (doc_id, text, source) that could be secrets.

    Returns one row per candidate: doc_id, start, end, value and the features.
    ``dictionary`` holds ordinary words; those under three letters are not used. Null
    texts have no candidates.
    """
    words = frozenset(w.lower() for w in dictionary if len(w) > 2)
    longest = max(map(len, words), default=0)
    shared = documents.sparkSession.sparkContext.broadcast(words)
    columns = ["doc_id", "start", "end", "value", *FEATURES]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([
                (doc_id, *found)
                for doc_id, text, source in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["source"])
                for found in describe(text, source, shared.value, longest)
            ], columns=columns)

    schema = "doc_id long, start int, end int, value string, " + ", ".join(f"{name} double" for name in FEATURES)
    texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"))
    return texts.mapInPandas(search, schema)


def _assemble(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(findings)


def train_forest(findings: DataFrame, max_findings: int = 20_000, trees: int = 30) -> RandomForestClassificationModel:
    """Learn from labelled findings: features and ``label``, 1 for a secret, 0 for a false alarm.

    At most ``max_findings`` findings are learned from, picked by a hash, half of them
    from each label, so that secrets count however rare they are.
    """
    secrets, others = (
        findings.where(F.col("label") == label).orderBy(F.xxhash64("value")).limit(max_findings // 2) for label in (1, 0)
    )
    sample = secrets.unionByName(others)
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=6, seed=7)
    return forest.fit(_assemble(sample.withColumn("label", F.col("label").cast("double"))).select("_features", "label"))


def keep_secrets(candidates: DataFrame, forest: RandomForestClassificationModel, least_score: float = 0.5) -> DataFrame:
    """The candidates that are secrets: doc_id, start, end, masked and score.

    ``masked`` shows the first four characters only. Repeated documents are each
    reported.
    """
    return forest.transform(_assemble(candidates)).select(
        "doc_id", "start", "end", F.concat(F.left("value", F.lit(4)), F.lit("...")).alias("masked"),
        vector_to_array("probability")[1].alias("score"),
    ).where(F.col("score") >= least_score)
