"""Vectorised hashing of the words and word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def chunks(texts: Sequence[str], size: int = CHUNK_BYTES, least: int = 0) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about ``size`` characters, so that the
    arrays built from one run stay small however long the batch is. A shorter text counts
    as ``least`` characters, for work that every text costs."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += max(len(text), least)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, CHUNK_BYTES * 2), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if len(known) <= CHUNK_BYTES * 2:
            _powers[base] = known
    return known


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(
    texts: Sequence[str], blanks: np.ndarray = _IS_SPACE, codes: np.ndarray = BYTE_CODES
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Words are runs of bytes that ``blanks`` does not mark, by default anything between
    ASCII white space; bytes with equal ``codes`` count as equal. Returns the 64-bit
    hashes in reading order and the number of words per text. Differences of one
    running polynomial sum give all hashes without a loop.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", dtype=np.uint8)
    blank = blanks[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _powers_of(_STEP, n)[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, n)[starts])
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    counts = np.diff(np.searchsorted(starts, text_ends, side="right"), prepend=0)
    return hashes, counts


def shingle_hashes(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words, repeats made distinct by their running number.

    A text with fewer words has one shingle of all its words, and one without words
    has none. Returns the hashes grouped by text, and the number per text. Two
    texts' sets of these hashes overlap as their bags of shingles do.
    """
    words, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), made)
    at = first[owner] + np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
    last = (first + counts)[owner]
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(width):
        total = total * np.uint64(_STEP) + np.where(at + j < last, padded[at + j], np.uint64(0))
    own = mix(total) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(ranked)), 0))
    repeat = np.empty(len(ranked), dtype=np.uint64)
    repeat[order] = np.arange(len(ranked)) - run_start
    return mix(total + repeat * np.uint64(_INVERSE)), made
