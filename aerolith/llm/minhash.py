"""Near-duplicate documents by weighted MinHash over word shingles.

Signatures come from darts: every element of a document owns regions as tall as its
weight, pseudo-random darts fall into the regions at ever later times, and each of
the signature's coordinates keeps the earliest dart that hits it. Equal regions
catch equal darts in every document, so two documents agree on a coordinate as
often as their bags of shingles overlap. A document takes a number of darts that
depends on the signature's length and hardly on its own.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.hashing import chunks, mix, shingle_hashes
from aerolith.llm.linking import linked_groups
from aerolith.llm.storage import Workspace

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: A dart takes as much memory as about so many characters of text.
CHARS_PER_DART = 6
#: Standard deviations by which a linked pair's sketches may differ more than expected. At the
#: least similarity one pair in 30,000 lies beyond, about as many as share no band.
SKETCH_MARGIN = 4
#: Bits of a text's parities. They tell texts of up to some 600 words apart almost exactly.
PARITIES = 1024


def _waits(seeds: np.ndarray) -> np.ndarray:
    """Exponential waiting times drawn by hash."""
    return -np.log((seeds.astype(np.float64) + 1.0) / 2.0**64)


def _darts(size: int) -> float:
    """The darts that fill ``size`` coordinates, however short a document is."""
    return size * (np.log(size) + 2)


def dart_signatures(elements: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates for bags of unit regions.

    ``elements`` holds the 64-bit regions of all bags one after the other, ``counts``
    the number per bag. Each region is hit about once per unit of time, and time runs
    until a bag has had enough darts to fill its coordinates. A coordinate that none
    has hit, and every coordinate of an empty bag, is ``NONE``.
    """
    until = _darts(size) / np.maximum(counts, 1)
    owner = np.repeat(np.arange(len(counts)), counts)
    spans = np.ceil(until).astype(np.int64)[owner]
    region = np.repeat(elements, spans)
    owner = np.repeat(owner, spans)
    clock = (np.arange(len(region)) - np.repeat(np.cumsum(spans) - spans, spans)).astype(np.float64)
    stop = np.minimum(clock + 1, until[owner])
    seed = mix(region + clock.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    signatures = np.full(len(counts) * size, NONE)
    while len(seed):
        clock = clock + _waits(seed)
        hit = clock < stop
        seed, clock, stop, owner = seed[hit], clock[hit], stop[hit], owner[hit]
        place = mix(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        early = (clock.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (place >> np.uint64(32))
        coordinate = (place & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(signatures, owner * size + coordinate.astype(np.int64), early)
        seed = mix(seed + np.uint64(1))
    return signatures.reshape(len(counts), size)


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """Two bits of every coordinate, all first bits before all second bits, 64 to an integer."""
    planes = []
    for bit in range(2):
        bits = ((signatures >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
        packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
        planes.append(packed.view(np.int64))
    return np.concatenate(planes, axis=1)


def _parities(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether an odd number of a text's shingles falls on each of ``PARITIES`` places, 64 to an integer.

    A shingle that only one of two texts has changes one place, so the texts differ in at
    least as many shingles as their parities do in bits.
    """
    place = np.repeat(np.arange(len(sizes)), sizes) * PARITIES + (shingles % np.uint64(PARITIES)).astype(np.int64)
    odd = np.bincount(place, minlength=len(sizes) * PARITIES).reshape(len(sizes), PARITIES) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)


def _sign(batches: Iterator[pd.DataFrame], bands: int, rows: int) -> Iterator[pd.DataFrame]:
    """The bucket of every band of a text's signature, and its sketch, parities and number of shingles."""
    salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for batch in batches:
        texts = [text.lower() for text in batch["text"]]
        for start, end in chunks(texts, least=int(_darts(bands * rows) * CHARS_PER_DART)):
            shingles, sizes = shingle_hashes(texts[start:end], SHINGLE_WORDS)
            signatures = dart_signatures(shingles, sizes, bands * rows)
            parts = signatures.reshape(end - start, bands, rows)
            keys = np.broadcast_to(salt, parts.shape[:2]).copy()
            for j in range(rows):
                keys = mix(keys ^ parts[:, :, j])
            filled = (parts != NONE).all(axis=2)
            yield pd.DataFrame({
                "id": batch["id"].to_numpy()[start:end],
                "buckets": [own[full] for own, full in zip(keys.view(np.int64), filled)],
                "trait": list(np.column_stack([_sketches(signatures), _parities(shingles, sizes), sizes])),
            })


def _may_link(size: int, similarity: float) -> Callable[[Column, Column], Column]:
    """Whether two texts may reach this similarity by their numbers of shingles, parities and sketches.

    At a similarity s, (1 - s) / (1 + s) of both texts' shingles are in one of them only.
    Two coordinates that differ still have equal bits in one case of four.
    """
    differ = 0.75 * (1 - similarity)
    most = size * differ + SKETCH_MARGIN * np.sqrt(size * differ * (1 - differ))
    words = -(-size // 64)
    last = 2 * words + PARITIES // 64
    unshared = (1 - similarity) / (1 + similarity)

    def near(left: Column, right: Column) -> Column:
        apart = [
            F.bit_count(left[i].bitwiseXOR(right[i]).bitwiseOR(left[i + words].bitwiseXOR(right[i + words])))
            for i in range(words)
        ]
        odd = [F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(2 * words, last)]
        sizes = left[last], right[last]
        return (
            (F.least(*sizes) >= similarity * F.greatest(*sizes))
            & (reduce(Column.__add__, apart) <= float(most))
            & (reduce(Column.__add__, odd) <= unshared * (sizes[0] + sizes[1]) + 1e-6)
        )

    return near


class _Shingles:
    """Sorted shingles of the texts last asked for, ``most`` shingles in all."""

    def __init__(self, most: int = 1 << 21):
        self.most, self.held, self.known = most, 0, OrderedDict()

    def __call__(self, text: str) -> np.ndarray:
        if text in self.known:
            self.known.move_to_end(text)
            return self.known[text]
        found = self.known[text] = np.sort(shingle_hashes([text.lower()], SHINGLE_WORDS)[0])
        self.held += len(found) + 1
        while self.held > self.most and len(self.known) > 1:
            self.held -= len(self.known.popitem(last=False)[1]) + 1
        return found


def _overlap(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    shingles = _Shingles()
    for left, right in batches:
        found = []
        for a, b in zip(left, right):
            b, a = shingles(b), shingles(a)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(both / max(len(a) + len(b) - both, 1))
        yield pd.Series(found, dtype=float)


def group_near_duplicates(
    documents: DataFrame, work: Workspace, similarity: float = 0.8, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Groups of documents (doc_id, text) linked by like bags of five-word shingles.

    Returns one row per document: doc_id, text_hash, ``component``, which names its
    group, and ``group_id``, the smallest doc_id of the group. Equal texts form one group.
    Texts that share a band of the signature, and whose sketches don't rule it out, are
    compared in full, and linked at a weighted Jaccard similarity of ``similarity`` or more. Case and white space do
    not count. Texts without words are like equal texts only; null texts are equal.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("id"))
    plain = keyed.where("text is not null").select("id", "text")
    signed = plain.mapInPandas(partial(_sign, bands=bands, rows=rows), "id long, buckets array<long>, trait array<long>")
    signed = work.save(signed.dropDuplicates(["id"]))
    members = signed.select("id", F.explode("buckets").alias("bucket"))
    overlap = F.pandas_udf(_overlap, "double")

    def measure(pairs: DataFrame) -> DataFrame:
        pairs = work.save(pairs)
        wanted = work.save(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        texts = work.save(plain.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")))
        both = pairs.join(texts.toDF("a", "_left"), "a").join(texts.toDF("b", "_right"), "b")
        return both.select("a", "b", (overlap("_left", "_right") >= similarity - 1e-9).alias("linked"))

    near = _may_link(bands * rows, similarity)
    groups = linked_groups(members, signed.select("id", "trait"), measure, near, work)
    rows_ = keyed.drop("text").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows_ = work.save(rows_)
    first = work.save(rows_.groupBy("component").agg(F.min("doc_id").alias("group_id")))
    return rows_.join(first, "component").select("doc_id", F.col("id").alias("text_hash"), "component", "group_id")


def keep_one_per_group(documents: DataFrame, work: Workspace, similarity: float = 0.8) -> DataFrame:
    """The documents (doc_id, text) without near duplicates, with all their columns.

    The document with the smallest doc_id of each group stays. Rows repeated with
    equal doc_id and text count as duplicates too, and so do null texts.
    """
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    kept = group_near_duplicates(documents, work, similarity).groupBy("component").agg(first)
    kept = work.save(kept.select(F.xxhash64("first.doc_id", "first.text_hash").alias("_key")))
    keyed = documents.withColumn("_key", F.xxhash64("doc_id", F.xxhash64("text")))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
