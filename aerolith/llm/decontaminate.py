"""Benchmark passages in documents, found although a few characters differ.

An item with a budget of k edits is cut into k + 1 pieces. Edits can damage k of
them at most, so a copy within the budget keeps one piece unharmed. One automaton
finds the pieces of all items in a single pass over a text, and every place that
holds one is verified by edit distance. Short items have no budget: they must occur
exactly and as whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.edits import find

_SPACES = "\t\n\x0b\x0c\r\x85\u00a0\u2028\u2029"


def fold(text: str) -> str:
    """Lower-case with plain spaces, every character keeping its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower()[:1] for c in text)
    for space in _SPACES:
        if space in low:
            low = low.replace(space, " ")
    return low


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word runs across either end of a piece of ``text``."""
    starts = start == 0 or not text[start - 1:start + 1].isalnum()
    return starts and (end == len(text) or not text[end - 1:end + 1].isalnum())


class ItemFinder:
    """Finds copies of some benchmark items in texts.

    Items under ``exact_chars`` characters are found only as they are, as whole words.
    """

    def __init__(self, items: list[tuple[int, str]], max_error: float, exact_chars: int):
        self.exact_chars = exact_chars
        self.items = []
        for item_id, text in items:
            text = fold(text)
            short = len(text) < exact_chars
            self.items.append((item_id, text.strip() if short else text, 0 if short else int(len(text) * max_error)))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, start))
        automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        return automaton

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        """The nearest copy of each item within its budget: item number to (distance, start, end)."""
        low = fold(text)
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, tuple[int, int]] = {}
        for last, (size, places) in self._automaton.iter(low):
            for n, offset in places:
                _, item, budget = self.items[n]
                begin = last + 1 - size - offset
                if len(item) < self.exact_chars:
                    if n not in found and _whole_words(low, begin, last + 1):
                        found[n] = (0, begin, last + 1)
                    continue
                near, far = begin - budget, begin + len(item) + 2 * budget
                seen = tried.get(n, (0, 0))
                if seen[0] <= near and far <= seen[1] or found.get(n, (1,))[0] == 0:
                    continue
                left, right = max(0, near - budget), far + budget
                tried[n] = left, right
                edits, start, end = find(item, low[left:right])
                if edits <= budget and (n not in found or edits < found[n][0]):
                    found[n] = (edits, left + start, left + end)
        return found


def _finders(benchmark: DataFrame, max_error: float, exact_chars: int, block_chars: int) -> Iterator[ItemFinder]:
    """The items in blocks of about ``block_chars`` characters, so that what is sent to
    every task stays bounded; each block takes one pass over the documents."""
    items = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).sort("item_id", "text").collect()
        if part:
            yield ItemFinder([tuple(r) for r in part], max_error, exact_chars)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error: float = 0.07,
    exact_chars: int = 40,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Copies of benchmark items (item_id, text) in documents (doc_id, text).

    Returns one row per document and item found: doc_id, item_id, edits, and the
    nearest copy's first and end character. A copy may differ from its item by
    ``max_error`` edits a character; case and kind of white space do not count.
    Null texts match nothing. Items under ``exact_chars`` characters must occur without
    edits and as whole words, and items without letters or digits are not looked for.
    Repeated documents are each reported.
    """
    schema = "doc_id long, item_id long, edits int, start int, end int"
    found = documents.sparkSession.createDataFrame([], schema)
    for finder in _finders(benchmark, max_error, exact_chars, block_chars):
        shared = documents.sparkSession.sparkContext.broadcast(finder)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (doc_id, shared.value.items[n][0], *match)
                    for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"])
                    for n, match in shared.value.matches(text).items()
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "start", "end"])

        texts = documents.where("text is not null").select(F.col("doc_id").cast("long"), "text")
        found = found.unionByName(texts.mapInPandas(search, schema))
    return found


def _is_clean(shared: Broadcast) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text is None or not shared.value.matches(text)).astype(bool)

    return clean


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error: float = 0.07,
    exact_chars: int = 40,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns.

    The settings and what counts as a copy are those of ``find_leaks``. Documents
    without text are kept.
    """
    kept = documents
    for finder in _finders(benchmark, max_error, exact_chars, block_chars):
        kept = kept.where(_is_clean(documents.sparkSession.sparkContext.broadcast(finder))("text"))
    return kept
