"""Suffix arrays by two-stage sorting, with the common prefixes of neighbours.

A suffix is small when it sorts before the suffix that starts one byte later, and large otherwise. Only
the small suffixes are sorted by comparing them. The large ones follow from them: going through the
buckets of first bytes in order, whatever has been placed puts the suffix one byte before it, when that
one is large, at the next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """Marks each suffix that sorts before its successor; the last one, followed by nothing, does not."""
    n = len(text)
    rises = np.zeros(n, bool)
    rises[:-1] = text[:-1] < text[1:]
    decides = np.ones(n, bool)
    decides[:-1] = text[:-1] != text[1:]
    at = np.where(decides, np.arange(n), n)  # a run of equal bytes goes by what ends it
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of `text`, sorted by their first `depth` bytes."""
    if not text:
        return np.zeros(0, np.int64)
    letters = np.frombuffer(text, np.uint8)
    small = small_suffixes(letters)
    starts = np.flatnonzero(small).tolist()
    starts.sort(key=[text[i : i + depth] if s else b"" for i, s in enumerate(small.tolist())].__getitem__)
    direct = np.array(starts, np.int64)
    bounds = np.searchsorted(letters[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []

    def induce(placed: np.ndarray, first: int) -> np.ndarray:
        """Sends the large suffixes before `placed` to their buckets; returns those for the bucket at hand."""
        before = placed[placed > 0] - 1
        before = before[(letters[before] >= first) & ~small[before]]
        heads = letters[before]
        order = np.argsort(heads, kind="stable")
        before, heads = before[order], heads[order]
        cuts = np.flatnonzero(np.diff(heads)) + 1
        own = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if letters[part[0]] == first:
                own = part
            else:
                buckets[letters[part[0]]].append(part)
        return own

    last = np.array([len(text) - 1], np.int64)
    buckets[letters[-1]].append(last)  # nothing follows it, so it is the least of its bucket
    for first in range(256):
        part = np.concatenate(buckets[first]) if buckets[first] else direct[:0]
        while len(part):  # as many steps as the longest run of this byte
            done.append(part)
            part = induce(part, first)
        own = direct[bounds[first] : bounds[first + 1]]
        done.append(own)
        if len(own):
            induce(own, first)
    return np.concatenate(done)


def shares_prefix(text: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """For each pair of neighbours in `order`: whether their common prefix has at least `depth` bytes."""
    n = len(order)
    if n < 2:
        return np.zeros(0, bool)
    letters = np.frombuffer(text, np.uint8)
    left, right = order[:-1], order[1:]
    result = (np.maximum(left, right) + depth) <= n
    for at in (depth - 1, depth // 2, depth // 4):  # a few places rule out most pairs
        rows = np.flatnonzero(result)
        result[rows] = letters[left[rows] + at] == letters[right[rows] + at]
    words = np.lib.stride_tricks.sliding_window_view(letters, depth) if n >= depth else None
    rows = np.flatnonzero(result)
    for at in range(0, len(rows), 8192):
        part = rows[at : at + 8192]
        result[part] = (words[left[part]] == words[right[part]]).all(axis=1)
    return result
