"""N-best SentencePiece segmentation and its exact inverse.

Every piece of the vocabulary that matches a text is an edge of a lattice over its
characters. A forward pass finds the best score up to every character. A search
from the end backwards then ranks paths by their own score plus that best score of
what is left, which is exact, so it completes segmentations in order of their score.

Pieces never run from a word into the space before the next one, so a text's lattice
falls apart into words. Each different word is searched once, and the best
segmentations of a text are put together from those of its words.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, filterfalse
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolith.llm.hashing import chunks

SPACE = "▁"
HELD_WORDS = 400_000
SCANNED_CHARS = 24

#: Position of the first id to replace, how many to replace, and the ids to put there.
Change = tuple[int, int, tuple[int, ...]]

_WORDS = re.compile(r" *[^ \n]+| +|\n")


class _Words:
    """Segmented words: best ids, score, and what the second choice loses, by number."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.first = self.count = np.zeros(0, dtype=np.int64)
        self.score = self.loss = np.zeros(0)

    def add(self, words: list[str], ids: np.ndarray, count: np.ndarray, score: np.ndarray, loss: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(count) - count)
        self.ids, self.count = np.append(self.ids, ids), np.append(self.count, count)
        self.score, self.loss = np.append(self.score, score), np.append(self.loss, loss)

    def best(self, number: int) -> tuple[tuple[int, ...], float]:
        first = self.first[number]
        return tuple(self.ids[first:first + self.count[number]].tolist()), float(self.score[number])


class PieceModel:
    """A SentencePiece vocabulary with byte fallback, read from its ``.model`` file.

    Unigram models keep their scores. Merge models store the rank of each merge, which
    becomes a log probability by Zipf's law: minus the logarithm of the rank.
    """

    def __init__(self, path: str, n_best: int = 3):
        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        self.n_best = n_best
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        self.bytes_of: list[bytes] = []
        scores = [model.get_score(i) for i in range(model.get_piece_size())]
        ranked = scores == sorted(scores, reverse=True) or min(scores) < -1000
        for i, score in enumerate(scores):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self.pieces[text] = i, -math.log(2 - score) if ranked else score
                self.bytes_of.append(text.encode())
        if not any(self.byte_ids):
            raise ValueError(f"{path} has no byte pieces, so texts could not be restored")
        if any("\n" in p or re.search(r"[^ ] ", p) for p in self.pieces):
            raise ValueError(f"{path} has pieces that run over the end of a word")
        self.longest = max(map(len, self.pieces))
        self.fallback = min(score for _, score in self.pieces.values()) - 10

    def segment(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first: (score, piece ids).

        A character that is no piece itself is spelled in bytes, at a score below
        that of every piece for each byte.
        """
        size, pieces = len(word), self.pieces
        best = [0.0] + [-math.inf] * size
        into: list[list[tuple[float, int, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            here = best[start]
            for end in range(start + 1, min(size, start + self.longest) + 1):
                known = pieces.get(word[start:end])
                if known is not None:
                    ids, score = (known[0],), known[1]
                elif end == start + 1:
                    raw = word[start].encode("utf-8", "surrogatepass")
                    ids, score = tuple(self.byte_ids[b] for b in raw), self.fallback * len(raw)
                else:
                    continue
                into[end].append((score, start, ids))
                if here + score > best[end]:
                    best[end] = here + score
        found: list[tuple[float, tuple[int, ...]]] = []
        queue = [(-best[size], 0, size, 0.0, None)]
        order = 0
        while queue and len(found) < n:
            total, _, at, after, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path is not None:
                    ids.extend(path[0])
                    path = path[1]
                found.append((-total, tuple(ids)))
                continue
            for score, start, ids in into[at]:
                order += 1
                heapq.heappush(queue, (-(best[start] + score + after), order, start, score + after, (ids, path)))
        return found

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pieces as a tree of characters: sorted (node, character) keys, the node each
        leads to, and every node's piece id (or -1) and score."""
        nodes: dict[str, int] = {"": 0}
        steps, ids, scores = {}, [-1], [0.0]
        for piece, (piece_id, score) in self.pieces.items():
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    steps[nodes[piece[:end - 1]] << 21 | ord(piece[end - 1])] = nodes[piece[:end]] = len(nodes)
                    ids.append(-1)
                    scores.append(0.0)
            ids[nodes[piece]], scores[nodes[piece]] = piece_id, score
        keys = np.array(sorted(steps), dtype=np.int64)
        return keys, np.array([steps[k] for k in keys.tolist()]), np.array(ids), np.array(scores)

    @cached_property
    def _known(self) -> _Words:
        return _Words()

    def learn(self, words: list[str]) -> np.ndarray:
        """Numbers of the words, after new ones have been segmented.

        The forward pass runs over all new words at once and keeps the two best scores
        up to every character. Words with rare characters, or very long ones, are
        searched one by one.
        """
        known = self._known
        new = set(filterfalse(known.number.__contains__, words))
        if new and len(known.number) + len(new) > HELD_WORDS:
            known = self._known = _Words()
            new = set(words)
        new = sorted(new, key=len, reverse=True)
        single = [word for word in new if len(word) > SCANNED_CHARS]
        if len(new) > len(single):
            single += self._scan(new[len(single):])
        if single:
            ranked = [self.segment(word, 2) for word in single]
            ids = [r[0][1] for r in ranked]
            known.add(
                single, np.fromiter(chain.from_iterable(ids), dtype=np.int32), np.array(list(map(len, ids))),
                np.array([r[0][0] for r in ranked]), np.array([r[0][0] - r[1][0] if len(r) > 1 else np.inf for r in ranked]),
            )
        return np.fromiter(map(known.number.__getitem__, words), dtype=np.int64, count=len(words))

    def _scan(self, words: list[str]) -> list[str]:
        """Forward pass over words sorted by falling length; returns those it can't treat."""
        keys, children, node_ids, node_scores = self._trie
        sizes = np.array([len(word) for word in words])
        width = int(sizes[0])
        chars = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.int64)
        best = np.full((width + 1, len(words)), -np.inf)
        second, ids, starts = best.copy(), np.zeros(best.shape, dtype=np.int32), np.zeros(best.shape, dtype=np.int32)
        best[0] = 0
        rare = np.zeros(len(words), dtype=bool)
        for start in range(width):
            rows, node = np.arange(np.searchsorted(-sizes, -start)), 0
            for end in range(start + 1, min(width, start + self.longest) + 1):
                inside = np.searchsorted(rows, np.searchsorted(-sizes, -end, side="right"))
                rows, node = rows[:inside], node[:inside] if end > start + 1 else 0
                step = (node << 21) | chars[rows, end - 1]
                at = np.minimum(np.searchsorted(keys, step), len(keys) - 1)
                fits = keys[at] == step
                if end == start + 1:
                    rare[rows[~fits]] = True
                rows, node = rows[fits], children[at[fits]]
                if not len(rows):
                    break
                piece = node_ids[node]
                full = piece >= 0
                if end == start + 1:
                    rare[rows[~full]] = True
                to, score = rows[full], node_scores[node[full]]
                one, two, had = best[start, to] + score, second[start, to] + score, best[end, to]
                second[end, to] = np.maximum(np.minimum(one, had), np.maximum(second[end, to], two))
                better = one > had
                to = to[better]
                best[end, to], ids[end, to], starts[end, to] = one[better], piece[full][better], start
        at, rows = sizes.copy(), np.arange(len(words))
        path, used = np.zeros((len(words), width), dtype=np.int32), np.zeros(len(words), dtype=np.int64)
        while len(rows := rows[(at[rows] > 0) & ~rare[rows]]):
            used[rows] += 1
            path[rows, width - used[rows]] = ids[at[rows], rows]
            at[rows] = starts[at[rows], rows]
        sound = np.flatnonzero(~rare)
        score = best[sizes[sound], sound]
        taken = np.arange(width) >= width - used[sound, None]
        self._known.add(
            [words[i] for i in sound], path[sound][taken], used[sound], score, score - second[sizes[sound], sound]
        )
        return [words[i] for i in np.flatnonzero(rare)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[float], list[list[tuple[float, list[Change]]]]]:
        """Segment texts: their best ids one after the other, the number of ids, the score,
        and the next best segmentations of each, as a score and the changes that lead
        there from the best ids."""
        split = [_WORDS.findall(" " + text) for text in texts]
        number = self.learn(list(chain.from_iterable(split)))
        known = self._known
        sizes = known.count[number]
        ends = np.cumsum(sizes)
        ids = known.ids[np.arange(sizes.sum()) + np.repeat(known.first[number] - ends + sizes, sizes)]
        counts, scores, others, at = [], [], [], 0
        for words in split:
            part = slice(at, at + len(words))
            at += len(words)
            own = number[part]
            counts.append(int(sizes[part].sum()))
            scores.append(float(known.score[own].sum()))
            others.append([(scores[-1] - lost, changes) for lost, changes in self._next_best(words, own, sizes[part])])
        return ids, np.array(counts), scores, others

    def _next_best(self, words: list[str], number: np.ndarray, sizes: np.ndarray) -> list[tuple[float, list[Change]]]:
        """What the next best segmentations of a text lose, and how they differ.

        Only the words that lose least by their second choice can take part: with
        n - 1 of them, n - 1 segmentations beat any that changes another word.
        """
        wanted, known = self.n_best - 1, self._known
        losses = known.loss[number]
        nearest = np.argpartition(losses, wanted)[:wanted] if len(words) > wanted else np.arange(len(words))
        ranked: list[tuple[float, list[Change]]] = [(0.0, [])]
        for i in sorted(nearest.tolist()):
            ids, score = known.best(number[i])
            start = int(sizes[:i].sum())
            choices = [(score - s, [(start, len(ids), new)]) for s, new in self.segment(words[i], self.n_best) if new != ids]
            both = ((lost + more, changes + change) for lost, changes in ranked for more, change in [(0.0, []), *choices])
            ranked = heapq.nsmallest(wanted + 1, both, key=itemgetter(0))
        return ranked[1:]

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for."""
        raw = b"".join(map(self.bytes_of.__getitem__, ids))
        return raw[1:].decode("utf-8", "surrogatepass")


def apply_changes(ids: list[int], changes: list[Change]) -> list[int]:
    """The ids of another segmentation, from those of the best and its changes."""
    out = list(ids)
    for start, count, new in sorted(changes, reverse=True):
        out[start:start + count] = new
    return out


ENCODED = (
    "doc_id long, ids array<int>, score double, "
    "others array<struct<score: double, changes: array<struct<start: int, count: int, ids: array<int>>>>>, "
    "restored boolean"
)


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Segment documents (doc_id, text) into the pieces of a vocabulary.

    Returns one row per document: doc_id; ids and score of the best segmentation;
    ``others``, the next best ones in order, as their score and their changes to the
    best ids; and ``restored``, whether decoding the ids gave the text back. All of
    these are null for a null text. An empty text has the one piece that
    SentencePiece puts before every text. Repeated documents are each encoded.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    schema = to_arrow_schema(StructType.fromDDL(ENCODED))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in chunks([text or "" for text in texts]):
                given = [text is not None for text in texts[start:end]]
                ids, counts, scores, others = shared.value.encode([text or "" for text in texts[start:end]])
                absent = pa.array([not x for x in given])
                offsets = pa.array(np.append(0, np.cumsum(counts)), type=pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids, type=pa.int32()))
                parts = np.split(ids, np.cumsum(counts)[:-1])
                same = [shared.value.decode(part.tolist()) == (text or "") for part, text in zip(parts, texts[start:end])]
                more = [[{"score": s, "changes": [dict(zip(("start", "count", "ids"), c)) for c in cs]} for s, cs in o] for o in others]
                columns = [batch.column("doc_id")[start:end]] + [
                    pc.if_else(absent, None, column)
                    for column in (lists, pa.array(scores), pa.array(more, type=schema.field("others").type), pa.array(same))
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, restored from the ``ids`` of every row; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda row: shared.value.decode(row.tolist()), na_action="ignore")

    return encoded.withColumn("text", decode("ids"))
