"""Lines that repeat across documents, exactly or with small edits.

Lines are compared by their words alone. MinHashes of a line's words, several to a band,
put lines that share most words into a common bucket, which makes an equality join. One
edit changes a large share of a line of few words, so such lines are also bucketed by
runs of three bytes. Such buckets also bring together many unlike lines, which differ in
length or in how often they use each letter; those are told apart before any text is read.
Lines that are then verified by edit distance form groups, and one occurrence of each stays.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.edits import distance, edits_by_words, fewest_edits, grams
from aerolith.llm.hashing import chunks, mix, word_hashes
from aerolith.llm.linking import likely_rows, linked_groups
from aerolith.llm.storage import Workspace

BANDS = 12
#: MinHashes that a band joins. Lines that share 80 % of their words miss all bands once in 40 cases.
WORDS_PER_BAND, RUNS_PER_BAND = 6, 5
#: Lines with fewer words are bucketed by runs of bytes too.
FEW_WORDS = 16
#: SimHashes of like lines with more words differ in about 10 bits, those of unlike lines in 32.
MAX_BITS = 22
#: From so many characters on, counting a line's runs of characters takes less time than an edit distance.
LONG = 2000
#: Kinds of characters counted per line of few words, each up to 15, in four bits of an integer.
KINDS = 16

_LINES = "doc long, doc_id long, line_no int, id long, keys array<int>, mark long, size int, few boolean"
_BLANKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BREAKS = r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def _majority(words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits that more than half of each line's hashes have set.

    Four 16-bit counters share an integer; lines with more words than one can count
    are counted bit by bit.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    if counts.max() >= 1 << 16:
        for bit in range(64):
            votes = np.add.reduceat((words >> np.uint64(bit)) & np.uint64(1), starts).astype(np.int64)
            out |= (2 * votes > counts).astype(np.uint64) << np.uint64(bit)
        return out
    for shift in range(16):
        votes = np.add.reduceat((words >> np.uint64(shift)) & np.uint64(0x0001000100010001), starts)
        for field in range(4):
            count = (votes >> np.uint64(16 * field)) & np.uint64(0xFFFF)
            out |= (2 * count.astype(np.int64) > counts).astype(np.uint64) << np.uint64(16 * field + shift)
    return out


def _bands(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A key per line and band, equal for lines with the same ``size`` MinHashes."""
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    factors = mix(np.arange(1, BANDS * size + 1)) | np.uint64(1)
    for i, factor in enumerate(factors):
        keys[:, i % BANDS] = mix(keys[:, i % BANDS] + np.minimum.reduceat(hashes * factor, starts))
    return keys.astype(np.uint32).view(np.int32)


def _runs(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of three bytes of lines with words, and where each line's start."""
    plain = [f" {re.sub(_BREAKS, ' ', line).strip()} ".encode("utf-8", "surrogatepass") for line in lines]
    data = np.frombuffer(b"".join(plain), dtype=np.uint8).astype(np.uint64)
    ends = np.cumsum([len(line) for line in plain])
    whole = np.ones(len(data), dtype=bool)
    whole[ends - 1] = whole[ends - 2] = False
    at = np.flatnonzero(whole)
    runs = mix(data[at] + (data[at + 1] << np.uint64(8)) + (data[at + 2] << np.uint64(16)) + np.uint64(1 << 24))
    return runs, np.searchsorted(at, np.concatenate([[0], ends[:-1]]))


def fingerprints(lines: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Identity, SimHash, bucket keys and number of words of each lower-case line.

    Two lines have one identity if their words are equal. The keys of a line with few
    words are twice as many.
    """
    words, counts = word_hashes(lines, _BLANKS)
    filled = np.flatnonzero(counts)
    identity, simhash = np.zeros(len(lines), dtype=np.uint64), np.zeros(len(lines), dtype=np.uint64)
    keys = [np.zeros(0, dtype=np.int32)] * len(lines)
    if len(filled):
        starts = np.cumsum(counts[filled]) - counts[filled]
        place = np.arange(len(words)) - np.repeat(starts, counts[filled])
        identity[filled] = mix(np.add.reduceat(mix(words + place.astype(np.uint64)), starts))
        simhash[filled] = _majority(words, starts, counts[filled])
        for i, own in zip(filled, _bands(words, starts, WORDS_PER_BAND)):
            keys[i] = own
        few = filled[counts[filled] < FEW_WORDS]
        if len(few):
            for i, own in zip(few, _bands(*_runs([lines[i] for i in few]), RUNS_PER_BAND)):
                keys[i] = np.concatenate([keys[i], own])
    return identity, simhash, keys, counts


def _characters(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of lines, where characters of words end in them, and where the lines end."""
    data = np.frombuffer(("\n".join(lines) + "\n").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    last = ~_BLANKS[data]
    last[:-1] &= (data[1:] & 0xC0) != 0x80
    return data, last, np.flatnonzero(data == 10)


def lengths(lines: list[str], words: np.ndarray) -> np.ndarray:
    """Characters of each line with single blanks between its ``words``."""
    _, last, ends = _characters(lines)
    return np.diff(np.cumsum(last, dtype=np.int64)[ends], prepend=0) + np.maximum(words - 1, 0)


def letter_counts(lines: list[str], words: np.ndarray) -> np.ndarray:
    """How often each kind of character occurs in each line with single blanks between its
    ``words``, 15 standing for any more.

    Characters are of one kind if the last bytes of their codes end alike, so an edit
    changes the counts of two kinds by one at most.
    """
    data, last, ends = _characters(lines)
    at = np.flatnonzero(last)
    kinds = np.searchsorted(ends, at) * KINDS + (data[at] & (KINDS - 1))
    counts = np.bincount(kinds, minlength=len(lines) * KINDS).reshape(-1, KINDS)
    counts[:, 0] += np.maximum(words - 1, 0)
    shifts = np.arange(0, 4 * KINDS, 4, dtype=np.uint64)
    return np.bitwise_or.reduce(np.minimum(counts, 15).astype(np.uint64) << shifts, axis=1)


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for start, end in chunks(texts):
            split = [text.lower().split("\n") for text in texts[start:end]]
            sizes = [len(lines) for lines in split]
            flat = [line for lines in split for line in lines]
            identity, simhash, keys, words = fingerprints(flat)
            few = words < FEW_WORDS
            marks = simhash.copy()
            marks[few] = letter_counts([flat[i] for i in np.flatnonzero(few)], words[few])
            number = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            rows = pd.DataFrame({
                "doc": np.repeat(batch["doc"].to_numpy()[start:end], sizes),
                "doc_id": np.repeat(batch["doc_id"].astype("Int64").array[start:end], sizes),
                "line_no": number, "id": identity.view(np.int64), "keys": keys, "size": lengths(flat, words).astype(np.int32),
                "mark": marks.view(np.int64), "few": few,
            })
            yield rows[words > 0]


def _alike(left: pd.Series, right: pd.Series, allowed: pd.Series) -> pd.Series:
    """Whether edit distances are at most ``allowed``. Most like lines differ in a few words, which is
    seen without their distance; long unlike lines are told apart by their runs of characters."""
    known = lru_cache(maxsize=256)(grams)

    def alike(a: str, b: str, most: float) -> bool:
        if edits_by_words(a, b, most) <= most:
            return True
        if len(a) >= LONG and fewest_edits(known(a), known(b)) > most:
            return False
        edits = distance(a, b, most)
        return edits is not None and edits <= most

    return pd.Series([alike(*pair) for pair in zip(left, right, allowed)], dtype=bool)


def _may_link(similarity: float) -> Callable[[Column, Column], Column]:
    """Whether two lines may be alike by their lengths and by their marks, which are counts of
    letters if they have few words and SimHashes otherwise. An edit changes two counts by one
    at most, so no like lines of few words are told apart."""

    def near(left: Column, right: Column) -> Column:
        allowed = (1 - similarity) * F.greatest(left["size"], right["size"])
        a, b = left["mark"], right["mark"]
        apart = [
            F.abs(F.shiftright(a, i).bitwiseAND(F.lit(15)) - F.shiftright(b, i).bitwiseAND(F.lit(15)))
            for i in range(0, 4 * KINDS, 4)
        ]
        marks = (
            F.when(left["few"] != right["few"], True)
            .when(left["few"], reduce(Column.__add__, apart) <= 2 * allowed)
            .otherwise(F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)
        )
        return (F.abs(left["size"] - right["size"]) <= allowed) & marks

    return near


def _like_lines(texts: DataFrame, distinct: DataFrame, similarity: float, work: Workspace) -> DataFrame:
    """Groups (id, component) of different lines that are alike."""
    near = _may_link(similarity)
    members = distinct.select("id", "mark", "size", "few", F.posexplode("keys").alias("band", "key")).select(
        "id", "mark", (F.shiftleft(F.col("band").cast("long"), 32) + F.col("key")).alias("bucket"), "size", "few"
    )
    left, right = (F.struct(*[F.col(f"{side}.{name}") for name in ("mark", "size", "few")]) for side in "lr")
    close = members.alias("l").join(
        members.alias("r"), (F.col("l.bucket") == F.col("r.bucket")) & (F.col("l.id") != F.col("r.id")) & near(left, right), "left_semi"
    )
    close = work.save(close)
    place = F.xxhash64("doc", "line_no").alias("place")
    wanted = work.save(
        distinct.join(close.select("id").distinct(), "id", "left_semi").select("id", "first.doc", "first.line_no")
        .select("id", place)
    )
    every = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(place, "line")
    found = likely_rows(every, wanted, "place").join(wanted, "place").dropDuplicates(["id"])
    lines = work.save(found.select("id", F.trim(F.regexp_replace(F.lower("line"), _BREAKS, " ")).alias("line")))
    alike = F.pandas_udf(_alike, "boolean")
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def measure(pairs: DataFrame) -> DataFrame:
        # Many pairs share their b. Edit distances take long for few bytes, so their tasks are not merged.
        both = pairs.join(lines.toDF("b", "_b"), "b").repartition(tasks, "a").join(lines.toDF("a", "_a"), "a")
        allowed = (1 - similarity) * F.greatest(F.length("_a"), F.length("_b"))
        both = both.where(F.abs(F.length("_a") - F.length("_b")) <= allowed)
        return both.select("a", "b", alike("_a", "_b", allowed).alias("linked"))

    traits = work.save(close.select("id", F.struct("mark", "size", "few").alias("trait")).distinct())
    return linked_groups(close.select("bucket", "id"), traits, measure, near, work)


def drop_repeated_lines(documents: DataFrame, work: Workspace, similarity: float = 0.9) -> DataFrame:
    """Keep one occurrence of every group of like lines in documents (doc_id, text).

    Returns the documents with all their columns, ``text`` without the repeated lines,
    and ``removed``, the number of lines taken out. Lines are alike if their words are
    equal, or if they share a bucket and edits of at most 1 - ``similarity``
    of the longer line turn one into the other. The occurrence
    with the smallest doc_id and line number stays. Lines without words and null
    texts are left as they are. Rows with equal doc_id and text are one document:
    they lose the same lines.
    """
    keyed = documents.drop("removed").withColumn("_doc", F.xxhash64("doc_id", "text"))
    texts = keyed.where("text is not null").select(F.col("_doc").alias("doc"), "doc_id", "text")
    lines = work.save(texts.mapInPandas(_lines, _LINES))
    place = F.struct("doc_id", "line_no", "doc")
    distinct = work.save(
        lines.groupBy("id").agg(
            F.min(place).alias("first"), F.count("*").alias("times"), F.first("keys").alias("keys"),
            *[F.first(name).alias(name) for name in ("mark", "size", "few")],
        )
    )
    groups = _like_lines(texts.select("doc", "text"), distinct, similarity, work)
    grouped = distinct.join(groups, "id")
    keep = work.save(grouped.groupBy("component").agg(F.min("first").alias("keep")))
    stays = work.save(
        distinct.join(groups, "id", "left_anti").where("times > 1").select("id", F.col("first").alias("keep"))
        .unionByName(grouped.join(keep, "component").select("id", "keep"))
    )
    repeats = likely_rows(lines.select("doc", "doc_id", "line_no", "id"), stays, "id").join(stays, "id").where(~place.eqNullSafe(F.col("keep")))
    gone = work.save(repeats.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line_no").alias("_gone")))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    return keyed.join(gone, "_doc", "left").withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
        "removed": F.coalesce(F.size("_gone"), F.lit(0)),
    }).drop("_doc", "_gone")
