"""Suffix array of a byte string by grouping, in two passes and without recursion.

The first pass sorts suffixes into groups by their longest Lyndon prefix.  It
starts with a group for each first byte and takes the groups in descending
order: every member points to the nearest suffix before it in a smaller group,
and the suffixes pointed at move up within their own group, for their prefix
goes on with the prefix of the group at hand.

The second pass emits the order inside the groups.  The suffix that follows a
suffix's Lyndon prefix is smaller than the suffix itself, so it has its place
already when its group's turn comes.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def _groups(data: bytes) -> tuple[list[int], list[int]]:
    """For each suffix: where its group starts in the suffix array, and the length of its longest Lyndon prefix."""
    values = np.frombuffer(data, np.uint8)
    order = np.argsort(values, kind="stable")
    counts = np.bincount(values, minlength=256)
    starts = np.cumsum(counts) - counts
    place = np.empty(len(data), np.int64)
    place[order] = np.arange(len(data))
    at, place, group = order.tolist(), place.tolist(), starts[values].tolist()
    size = {s: c for s, c in zip(starts.tolist(), counts.tolist()) if c}
    length, smaller = [1] * len(data), [-1] * len(data)
    end = len(data)
    while end:
        start = group[at[end - 1]]
        members = sorted(at[start:end])
        pointed: dict[int, int] = defaultdict(int)
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] += 1
        times: dict[int, list[int]] = defaultdict(list)
        for j, n in pointed.items():
            times[n].append(j)
        prefix = length[members[0]]
        for n in sorted(times, reverse=True):
            moved: dict[int, list[int]] = defaultdict(list)
            for j in times[n]:
                moved[group[j]].append(j)
            for old, suffixes in moved.items():
                size[old] -= len(suffixes)
                new = old + size[old]
                for k, j in enumerate(suffixes, new):
                    # trade places with the suffix that is there now
                    other, was = at[k], place[j]
                    at[was], place[other] = other, was
                    at[k], place[j] = j, k
                for j in suffixes:
                    group[j] = new
                    length[j] += n * prefix
                size[new] = len(suffixes)
        end = start
    return group, length


def suffix_array(data: bytes) -> np.ndarray:
    """Starts of all suffixes of ``data`` in ascending order."""
    if not data:
        return np.zeros(0, np.int64)
    group, length = _groups(data)
    n = len(data)
    follows = np.arange(n) + np.array(length)
    order = np.argsort(follows, kind="stable")
    first = np.searchsorted(follows[order], np.arange(n + 2)).tolist()
    order = order.tolist()
    out, free = [0] * n, group[:]  # free[g]: next free place of the group that starts at g
    for g in set(group):
        free[g] = g
    for done in range(-1, n):
        s = n if done < 0 else out[done]
        for j in order[first[s] : first[s + 1]]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
    return np.array(out, np.int64)
