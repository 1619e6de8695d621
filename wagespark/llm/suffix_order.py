"""Suffix array by grouping suffixes by their Lyndon prefixes.

The longest Lyndon word a suffix starts with decides its group. Groups are
settled from the largest down: each member passes its word on to the nearest
earlier suffix of a smaller group, which moves up behind its old group. Then
one pass from the smallest suffix up writes the order within every group. No
suffix is renamed and nothing recurses; time grows with the length of the text.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of small integers, sorted."""
    group, before = lyndon_groups(text)
    return _emit(group, before)


def lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Per suffix: where its group starts in the order, and the previous smaller suffix."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    starts = np.searchsorted(ranked, ranked)
    group = np.empty(n, np.int64)
    group[order] = starts
    group, order = group.tolist(), order.tolist()
    place = [0] * n
    for i, suffix in enumerate(order):
        place[suffix] = i
    end = [0] * (n + 1)  # where the group that starts here ends
    for i, start in enumerate(starts.tolist()):
        end[start] = i + 1
    before = [-1] * n
    stop = n
    while stop > 0:
        start = group[order[stop - 1]]
        extended: dict[int, int] = {}
        for suffix in sorted(order[start:stop]) if stop - start > 1 else order[start:stop]:
            at = suffix - 1
            while at >= 0 and group[at] >= start:
                at = before[at]
            before[suffix] = at
            if at >= 0:
                extended[at] = extended.get(at, 0) + 1
        by_repeats: dict[int, list[int]] = {}
        for suffix, repeats in extended.items():
            by_repeats.setdefault(repeats, []).append(suffix)
        for repeats in sorted(by_repeats, reverse=True):
            moved: dict[int, int] = {}
            for suffix in by_repeats[repeats]:
                old = group[suffix]
                last = end[old] - 1 - moved.get(old, 0)
                moved[old] = moved.get(old, 0) + 1
                other, here = order[last], place[suffix]
                order[here], order[last] = other, suffix
                place[other], place[suffix] = here, last
            for old, count in moved.items():
                new = end[old] - count
                if new == old:
                    continue
                end[new], end[old] = end[old], new
                for i in range(new, end[new]):
                    group[order[i]] = new
        stop = start
    return group, before


def _emit(group: list[int], before: list[int]) -> np.ndarray:
    n = len(group)
    order, front, placed = [0] * n, list(range(n)), bytearray(n)
    for i in range(-1, n):
        at = (order[i] if i >= 0 else n) - 1
        while at >= 0 and not placed[at]:
            start = group[at]
            order[front[start]] = at
            front[start] += 1
            placed[at] = 1
            at = before[at]
    return np.array(order, np.int64)
