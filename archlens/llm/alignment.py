"""Banded edit distance, with one band of the alignment matrix held in the bits of an integer.

The matrix of two sequences has a row per item of the first and a column per item of the
second.  An alignment of at most ``limit`` edits stays within ``limit`` diagonals of the main
one.  Neighbouring cells differ by at most one, so a column of the band is two bit sets:
where the value rises and where it falls going down.  One column follows from the last with a
dozen integer operations, whatever the width of the band.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def positions(items: Sequence) -> dict:
    """For each distinct item, the set of its positions as the bits of an integer."""
    where: dict = defaultdict(int)
    at: dict = defaultdict(list)
    for i, item in enumerate(items):
        at[item].append(i)
    for item, found in at.items():
        if len(found) < 8:
            for i in found:
                where[item] |= 1 << i
        else:
            bits = bytearray(len(items) // 8 + 1)
            for i in found:
                bits[i >> 3] |= 1 << (i & 7)
            where[item] = int.from_bytes(bits, "little")
    return where


def edit_distance(a: Sequence, b: Sequence, limit: int) -> int | None:
    """The least number of insertions, deletions and replacements that turn ``a`` into ``b``, or None if over ``limit``."""
    low, high_a, high_b = 0, len(a), len(b)
    while low < high_a and low < high_b and a[low] == b[low]:
        low += 1
    while high_a > low and high_b > low and a[high_a - 1] == b[high_b - 1]:
        high_a, high_b = high_a - 1, high_b - 1
    a, b = a[low:high_a], b[low:high_b]
    if len(a) > len(b):
        a, b = b, a
    n, m = len(a), len(b)
    if m - n > limit:
        return None
    if n == 0:
        return m
    # Each edit changes one item at most on either side, so items without a partner bound the distance.
    if m - sum((Counter(a) & Counter(b)).values()) > limit:
        return None
    where = positions(a)
    # Rows above the band are never read again, and rows below it are reached by the column in
    # which they enter: there, the vertical difference counts as a rise.
    top, height = 0, min(n, limit + 1)
    full = (1 << height) - 1
    rise, fall, last = full, 0, height  # last: value in the band's lowest cell
    for j in range(m):
        bottom = min(n, j + 1 + limit)
        if bottom > top + height:  # a row enters the band from below
            height += 1
            rise |= 1 << (height - 1)
            last += 1
            full = (1 << height) - 1
        same = (where.get(b[j], 0) >> top) & full
        diagonal = ((((same & rise) + rise) ^ rise) | same | fall) & full  # cells equal to their upper left one
        right_rise = fall | (full & ~(diagonal | rise))
        right_fall = diagonal & rise
        lowest = 1 << (height - 1)
        if right_rise & lowest:
            last += 1
        elif right_fall & lowest:
            last -= 1
        right_rise = (right_rise << 1 | 1) & full  # the cell above the band rises along its row
        right_fall = (right_fall << 1) & full
        rise = right_fall | (full & ~(diagonal | right_rise))
        fall = right_rise & diagonal
        if j - limit > top:  # the highest row leaves the band
            top, height = top + 1, height - 1
            rise, fall, full = rise >> 1, fall >> 1, full >> 1
    return last if last <= limit else None


def best_occurrence(pattern: str, text: str, limit: int, where: dict | None = None) -> tuple[int, int] | None:
    """The stretch of ``text`` nearest to ``pattern``: ``(edits, end)``, or None if it takes over ``limit`` edits."""
    where = where or positions(pattern)
    n = len(pattern)
    full, lowest = (1 << n) - 1, 1 << (n - 1)
    rise, fall, value, best = full, 0, n, None
    for j, item in enumerate(text):
        same = where.get(item, 0)
        diagonal = ((((same & rise) + rise) ^ rise) | same | fall) & full
        right_rise = fall | (full & ~(diagonal | rise))
        right_fall = diagonal & rise
        value += bool(right_rise & lowest) - bool(right_fall & lowest)
        right_rise, right_fall = (right_rise << 1) & full, (right_fall << 1) & full  # a match may begin anywhere
        rise = right_fall | (full & ~(diagonal | right_rise))
        fall = right_rise & diagonal
        if value <= limit and (best is None or value < best[0]):
            best = value, j + 1
    return best
