"""Edit distances by Myers' bit-parallel method.

One integer holds a whole column of the distance table, a bit per character of
the pattern, so each character of the text costs a few integer operations.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat
from math import inf

GRAM = 4
#: Columns of the distance table between two looks at whether the limit is passed.
STRIDE = 32


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | (1 << i)
    return masks


def _last_row(pattern: str, text: str, anchored: bool) -> list[int]:
    """Distance of the whole pattern to the best piece of text ending at each place.

    ``anchored`` pieces start where the text starts.
    """
    size = len(pattern)
    masks, full, top = _masks(pattern), (1 << size) - 1, 1 << (size - 1)
    up, down, score, row = full, 0, size, [size]
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right = down | (full & ~(diagonal | up))
        left = diagonal & up
        if right & top:
            score += 1
        elif left & top:
            score -= 1
        right = (right << 1) | anchored
        up = full & ((left << 1) | ~(diagonal | right))
        down = right & diagonal
        row.append(score)
    return row


def _shared(a: str, b: str) -> int:
    """Length of the longest common start, by bisection."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def grams(text: str) -> Counter:
    """How often each run of ``GRAM`` characters occurs."""
    return Counter(map("".join, zip(*[text[i:] for i in range(GRAM)])))


def fewest_edits(a: Counter, b: Counter) -> int:
    """A lower bound of the distance of two strings from their ``grams``: one edit changes
    no more than ``GRAM`` of them."""
    return -(-(max(a.total(), b.total()) - (a & b).total()) // GRAM)


def distance(a: str, b: str, most: float = inf) -> int | None:
    """Levenshtein distance of two strings; null if it is seen to be over ``most`` half-way.

    What they share at both ends costs nothing. A way through the table that costs at most
    ``most`` leaves no higher value on the diagonal that ends in the table's last corner.
    """
    start = _shared(a, b)
    a, b = a[start:], b[start:]
    end = _shared(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    if len(a) > len(b):
        a, b = b, a
    masks, full = _masks(a), (1 << len(a)) - 1
    up, down = full, 0
    for done in range(STRIDE, len(b) + STRIDE, STRIDE):
        for same in map(masks.get, b[done - STRIDE:done], repeat(0)):
            diagonal = ((((same & up) + up) ^ up) | same | down) & full
            right = ((down | ((diagonal | up) ^ full)) << 1) | 1
            up = (((diagonal & up) << 1) | ((diagonal | right) ^ full)) & full
            down = right & diagonal
        row = done - len(b) + len(a)
        if 0 < row < len(a):
            above = (1 << row) - 1
            if done + (up & above).bit_count() - (down & above).bit_count() > most:
                return None
    return len(b) + up.bit_count() - down.bit_count()


def edits_by_words(a: str, b: str, most: float) -> int:
    """Edits of one way to turn a string into another, word by word; cut short over ``most``.

    Takes a small part of the time of ``distance``, which is never more. Words are
    exchanged whole, or left out where the next one fits.
    """
    left, right = a.split(" "), b.split(" ")
    i = j = edits = 0
    while i < len(left) and j < len(right) and edits <= most:
        x, y = left[i], right[j]
        if x != y:
            next_x, next_y = left[i + 1:i + 2], right[j + 1:j + 2]
            if next_x != next_y and next_x == [y]:
                edits += len(x) + 1
                i += 1
                continue
            if next_x != next_y and next_y == [x]:
                edits += len(y) + 1
                j += 1
                continue
            edits += max(len(x), len(y))
        i += 1
        j += 1
    return edits + sum(len(word) + 1 for word in left[i:] + right[j:])


def find(pattern: str, text: str) -> tuple[int, int, int]:
    """The piece of ``text`` nearest to ``pattern``: (distance, start, end)."""
    at = text.find(pattern)
    if at >= 0:
        return 0, at, at + len(pattern)
    row = _last_row(pattern, text, False)
    best = min(row)
    end = row.index(best)
    back = _last_row(pattern[::-1], text[:end][::-1], True)
    return best, end - back.index(best), end
