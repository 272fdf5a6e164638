"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to three bytes long. A byte costs
the bits an adaptive coder with frozen counts would need: if the longest known
context has not seen it, the escape is paid and the next shorter context asked,
down to a flat distribution over all bytes. The language that codes the whole
text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.hashing import chunks

ORDER = 3
UNKNOWN = "und"


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some texts, the three bytes before each, and where each text lies."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    gap = b"\n" * ORDER
    data = np.frombuffer(gap + gap.join(parts) + gap, dtype=np.uint8).astype(np.int32)
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    starts = np.cumsum(sizes + ORDER) - sizes - ORDER
    before = (data[:-3] << 16) | (data[1:-2] << 8) | data[2:-1]
    return before, data[3:], starts, sizes


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            texts = list(texts)
            for start, end in chunks(texts):
                before, now, starts, sizes = _windows(texts[start:end])
                inside = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                grams, counts = np.unique((before[inside].astype(np.int64) << 8) | now[inside], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


@dataclass
class LanguageModel:
    """Frozen counts of four-byte runs per language; small enough to send to every task.

    ``min_context`` is how often a context must occur, over all languages, to be kept.
    """

    languages: list[str]
    lang: np.ndarray
    gram: np.ndarray
    n: np.ndarray
    min_context: int = 16

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Context number by the last three bytes, and bits by language, context and byte.

        Built language by language, as every Python worker holds its own tables."""
        place = np.zeros((256, 256, 256), dtype=np.int32)
        costs = [[np.full((1, 256), 8.0, dtype=np.float32)] for _ in self.languages]
        total = 1
        for order in range(ORDER + 1):
            context = (self.gram >> 8) & ((1 << 8 * order) - 1)
            kept, seen = np.unique(context, return_inverse=True)
            often = np.bincount(seen, weights=self.n) >= (self.min_context if order else 0)
            kept, number = kept[often], np.cumsum(often) - 1
            a, b, c = kept >> 16, (kept >> 8) & 255, kept & 255
            shorter = place[a, b, c]
            for lang, own in enumerate(costs):
                use = often[seen] & (self.lang == lang)
                cell = number[seen[use]] * 256 + (self.gram[use] & 255)
                counts = np.bincount(cell, weights=self.n[use], minlength=len(kept) * 256).reshape(-1, 256)
                distinct = (counts > 0).sum(axis=1, keepdims=True)
                mass = np.maximum(counts.sum(axis=1, keepdims=True) + distinct, 1)
                escape = np.where(distinct > 0, -np.log2(np.maximum(distinct, 1) / mass), 0.0)
                bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / mass), escape + np.concatenate(own)[shorter])
                own.append(bits.astype(np.float32))
            ids = np.arange(total, total + len(kept))
            total += len(kept)
            if order == 0:
                place[:] = ids[0]
            elif order == 1:
                place[:, :, c] = ids
            elif order == 2:
                place[:, b, c] = ids
            else:
                place[a, b, c] = ids
        # Few contexts are kept, so their numbers mostly fit two bytes.
        place = place.reshape(-1).astype(np.min_scalar_type(total))
        return place, np.stack([np.concatenate(own).reshape(-1) for own in costs])

    def bits(self, texts: list[str]) -> np.ndarray:
        """Code length of every text under every language, in bits."""
        place, costs = self.tables
        out = np.zeros((len(texts), len(self.languages)))
        for start, end in chunks(texts):
            before, now, starts, sizes = _windows(texts[start:end])
            at = place[before].astype(np.int64) * 256 + now
            filled = np.flatnonzero(sizes)
            bounds = np.stack([starts[filled], starts[filled] + sizes[filled]], axis=1).reshape(-1)
            for j, cost in enumerate(costs if len(filled) else []):
                spent = np.append(cost[at], np.float32(0))
                out[start + filled, j] = np.add.reduceat(spent, bounds, dtype=np.float64)[::2]
        return out


def learn_languages(labelled: DataFrame, texts_per_language: int = 500, min_context: int = 16) -> LanguageModel:
    """Count byte runs of labelled texts (text, lang).

    At most ``texts_per_language`` whole texts of each language are learned from,
    picked by a hash of the text; rows without text or language are not used.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    sample = rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= texts_per_language)
    grams = (
        sample.select("text", "lang").mapInPandas(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    grams = grams.sort_values(["lang", "gram"])
    languages = sorted(grams["lang"].unique())
    codes = grams["lang"].map({x: i for i, x in enumerate(languages)})
    return LanguageModel(
        languages, codes.to_numpy(dtype=np.int64), grams["gram"].to_numpy(dtype=np.int64),
        grams["n"].to_numpy(dtype=np.int64), min_context,
    )


def identify_language(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to rows with a ``text`` column.

    The score is the share of the best language when code lengths are read as
    probabilities. A text that is null or holds no letter, and every text when the
    model has learned no language, is ``und`` with score 0. Equal code lengths go to
    the language first in the alphabet. Columns of the same names are replaced.
    """
    if not model.languages:
        return texts.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            bits = known.bits(batch.fillna("").tolist())
            least = bits.min(axis=1)
            score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            yield pd.DataFrame({"lang": np.array(known.languages, dtype=object)[bits.argmin(axis=1)], "score": score})

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        texts.withColumn("_guess", guess("text"))
        .withColumns({
            "lang_pred": F.when(readable, F.col("_guess.lang")).otherwise(UNKNOWN),
            "score": F.when(readable, F.col("_guess.score")).otherwise(0.0),
        })
        .drop("_guess")
    )
