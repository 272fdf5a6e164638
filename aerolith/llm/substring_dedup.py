"""Passages of many words that stand elsewhere already, found by difference-cover anchors.

Two equal passages of ``width`` words lie at any two places of their documents. Of the
places modulo 13, {0, 1, 3, 9} hold every difference, so both passages have a place of
this kind at the same distance from their start, less than 13 words in. Short anchors
are therefore hashed at these places only. Anchors that occur once lead to nothing.
Around the others the whole passages are hashed, and all but the earliest of each go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.hashing import chunks, mix, word_hashes
from aerolith.llm.storage import Workspace

PERIOD = 13
COVER = (0, 1, 3, 9)
SLOT_CHARS = 32 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

PACKED = "slot long, hashes binary, docs binary, places binary"
PLACES = "doc_id long, place int"


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``length`` words from every word on."""
    padded = np.concatenate([words, np.zeros(length, dtype=np.uint64)])
    total = np.zeros(len(words), dtype=np.uint64)
    for i in range(length):
        total = total * _STEP + padded[i : i + len(words)]
    return mix(total)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges from ``starts`` to before ``ends``."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _flat(lists: pd.Series, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places listed per text as places in the run of texts, and their texts' numbers."""
    sizes = np.array([0 if x is None else len(x) for x in lists])
    if not sizes.sum():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.concatenate([x for x in lists if x is not None and len(x)]).astype(np.int64) + first[owner], owner


def _pack(slot: np.ndarray, hashes: np.ndarray | None, docs: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """One row per slot, with all that goes there."""
    order = np.argsort(slot, kind="stable")
    slots, starts = np.unique(slot[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]

    def split(values: np.ndarray, kind) -> list[bytes]:
        sorted_values = values[order].astype(kind)
        return [sorted_values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    return pd.DataFrame({
        "slot": slots.astype(np.int64),
        "hashes": split(hashes, np.uint64) if hashes is not None else [b""] * len(slots),
        "docs": split(docs, np.int64), "places": split(places, np.int32),
    })


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kinds = {"hashes": np.uint64, "docs": np.int64, "places": np.int32}
    return tuple(np.frombuffer(b"".join(rows[c].to_pylist()), dtype=kind) for c, kind in kinds.items())


def _same(hashes: np.ndarray) -> np.ndarray:
    """Which of the sorted ``hashes`` equal the one before."""
    return np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, dtype=bool)


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Documents in runs of bounded size, with the words' hashes, the number of words of
    every document, and for every word its document's number, place and words to come."""
    for batch in batches:
        texts = batch["text"].fillna("").to_list()
        for start, end in chunks(texts):
            words, counts = word_hashes(texts[start:end])
            owner = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(words)) - (np.cumsum(counts) - counts)[owner]
            yield batch.iloc[start:end], words, counts, owner, place, counts[owner] - place


def _repeated_anchors(docs: DataFrame, width: int, slots: int) -> DataFrame:
    """Per document the places of anchors that occur more than once."""
    length = width - PERIOD + 1

    def hash_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, counts, owner, place, left in _texts(batches):
            at = np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= length) & (counts[owner] >= width))
            hashes = _run_hashes(words, length)[at]
            at, hashes = at[order := np.argsort(hashes, kind="stable")], hashes[order]
            ids, again = rows["doc_id"].to_numpy(np.int64)[owner[at]], _same(hashes)
            met = again | np.append(again[1:], False)
            yield _pack(hashes[~again] % np.uint64(slots), hashes[~again], ids[~again], place[at][~again])
            # Anchors met twice in this run of texts are settled. They travel without
            # their hash, so a passage in very many documents doesn't fill one slot.
            yield _pack(mix(ids[met].astype(np.uint64)) % np.uint64(slots), None, ids[met], place[at][met])

    def keep_repeated(rows: pa.Table) -> pa.Table:
        settled = pa.compute.equal(pa.compute.binary_length(rows["hashes"]), 0)
        hashes, ids, places = _unpack(rows.filter(pa.compute.invert(settled)))
        order = np.argsort(hashes, kind="stable")
        again = _same(hashes[order])
        found = order[again | np.append(again[1:], False)[: len(again)]]
        _, known_ids, known_places = _unpack(rows.filter(settled))
        return pa.table({"doc_id": np.append(ids[found], known_ids), "place": np.append(places[found], known_places)})

    packed = docs.mapInPandas(hash_anchors, PACKED)
    return _gather(packed.groupBy("slot").applyInArrow(keep_repeated, PLACES), "anchors")


def _passages_around(anchors: pd.Series, counts: np.ndarray, width: int) -> np.ndarray:
    """Which words start a passage of ``width`` words that holds one of the ``anchors``."""
    first = np.cumsum(counts) - counts
    at, owner = _flat(anchors, first)
    starts = np.maximum(at - PERIOD + 1, first[owner])
    ends = np.minimum(at, first[owner] + counts[owner] - width) + 1
    return _covered(starts, np.maximum(ends, starts), int(counts.sum()))


def _earliest_passages(docs: DataFrame, width: int, slots: int) -> DataFrame:
    """Per document the places where a passage around an anchor occurs for the first time."""

    def hash_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, words, counts, owner, place, _ in _texts(batches):
            at = np.flatnonzero(_passages_around(rows["anchors"], counts, width))
            hashes, ids = _run_hashes(words, width)[at], rows["doc_id"].to_numpy(np.int64)[owner[at]]
            order = np.lexsort((place[at], ids, hashes))
            first = order[~_same(hashes[order])]
            yield _pack(hashes[first] % np.uint64(slots), hashes[first], ids[first], place[at][first])

    def keep_earliest(rows: pa.Table) -> pa.Table:
        hashes, ids, places = _unpack(rows)
        order = np.lexsort((places, ids, hashes))
        first = order[~_same(hashes[order])]
        return pa.table({"doc_id": ids[first], "place": places[first]})

    packed = docs.mapInPandas(hash_passages, PACKED)
    return _gather(packed.groupBy("slot").applyInArrow(keep_earliest, PLACES), "earliest")


def _gather(found: DataFrame, name: str) -> DataFrame:
    """The places found in every document as one list."""
    return found.groupBy("doc_id").agg(F.collect_list("place").alias(name))


def drop_repeated_passages(documents: DataFrame, work: Workspace, width: int = 20) -> DataFrame:
    """Take out of ``documents`` (doc_id, text) all words of passages that occur earlier.

    A passage is ``width`` words in a row, at least 14, between ASCII white space, compared
    as they are. It occurs earlier if the same words start in a document with a smaller
    id, or further up in the same one. All passages are judged on the texts as given.

    Returns doc_id, text (the words left, joined by one space), n_words and n_removed.
    Null and empty texts have no words and stay as empty texts, texts shorter than a
    passage keep all words, documents without an id are left out, other columns are
    ignored, and an empty table gives no rows. Passages are known by 64-bit hashes.

    Anchors and passages meet in slots whose number grows with the texts, so that a slot
    always fits in a task. Texts are shuffled by document once, for both joins.
    """
    docs = documents.where("doc_id is not null").select("doc_id", "text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    slots = math.ceil((chars + 1) / SLOT_CHARS)
    anchors = work.save(_repeated_anchors(docs, width, slots))
    earliest = _earliest_passages(docs.join(anchors, "doc_id"), width, slots)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, _, counts, _, _, _ in _texts(batches):
            size, first = int(counts.sum()), np.cumsum(counts) - counts
            later = _passages_around(rows["anchors"], counts, width)
            later[_flat(rows["earliest"], first)[0]] = False
            starts = np.flatnonzero(later)
            gone = _covered(starts, starts + width, size)
            texts = []
            for text, start, count in zip(rows["text"].fillna(""), first, counts):
                words, out = text.encode("utf-8", "surrogatepass").split(), gone[start : start + count]
                if out.any():
                    words = [words[i] for i in np.flatnonzero(~out)]
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.append(first, size)])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text": texts, "n_words": counts, "n_removed": removed})

    marked = docs.join(anchors, "doc_id", "left").join(earliest, "doc_id", "left")
    return marked.mapInPandas(cut, "doc_id long, text string, n_words long, n_removed long")
