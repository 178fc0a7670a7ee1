"""Suffix arrays of byte strings by two-stage sorting."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    keys = np.append(data.astype(np.uint64), np.zeros(8, np.uint64))
    for width in (1, 2, 4):
        keys[:-width] = (keys[:-width] << np.uint64(8 * width)) | keys[width:]
    return keys


def _sorted_directly(eight: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes, eight bytes at a time; only ties are looked at again."""
    keys = eight[suffixes]
    order = np.argsort(keys)
    keys, order = keys[order], suffixes[order]
    group = np.zeros(len(order), np.int64)
    group[1:] = np.cumsum(keys[1:] != keys[:-1])
    past = len(eight) - 1
    for offset in range(8, depth, 8):
        same = np.zeros(len(order), bool)
        same[1:] = group[1:] == group[:-1]
        same[:-1] |= same[1:]
        tied = np.flatnonzero(same)
        if not len(tied):
            break
        keys, within = eight[np.minimum(order[tied] + offset, past)], group[tied]
        # Groups that are still all alike keep their order.
        apart = np.zeros(len(order), bool)
        apart[within[1:][(keys[1:] != keys[:-1]) & (within[1:] == within[:-1])]] = True
        unsorted = apart[within]
        tied, keys, within = tied[unsorted], keys[unsorted], within[unsorted]
        if not len(tied):
            continue
        again = np.lexsort((keys, within))
        order[tied] = order[tied][again]
        keys = keys[again]
        # Numbers of groups only need to rise where a group starts.
        starts = np.zeros(len(order), bool)
        starts[1:] = group[1:] != group[:-1]
        starts[tied[1:]] |= (keys[1:] != keys[:-1]) & (within[1:] == within[:-1])
        group = np.cumsum(starts)
    return order


def suffix_array(data: np.ndarray, depth: int, places: np.ndarray | None = None) -> np.ndarray:
    """All suffixes of ``data``, or those from ``places`` on, in order of their first ``depth`` bytes at least.

    Given places are sorted directly.  Of all suffixes, only those that are
    smaller than their successor are.  The others follow from one scan over
    the buckets of first bytes: when a suffix is reached, the one that starts
    a byte earlier is the next of its own bucket.  Here, a whole bucket is
    scanned at a time.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    if places is not None:
        return _sorted_directly(eight_bytes(data), places, depth)
    differs = np.append(data[1:] != data[:-1], True)
    ends = np.flatnonzero(differs)
    end = ends[np.cumsum(differs) - differs]  # where each run of equal bytes ends
    following = np.append(data[1:], 0)[end]
    smaller = (data < following) & (end < size - 1)
    direct = _sorted_directly(eight_bytes(data), np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([size - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[(data[wave] == byte) & ~smaller[wave]]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        order = np.concatenate(bucket)
        out.append(order)
        before = order[order > 0] - 1
        before = before[~smaller[before] & (data[before] > byte)]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        cuts = np.searchsorted(np.sort(first), np.arange(257))
        for later in np.unique(first).tolist():
            waiting[later].append(before[cuts[later] : cuts[later + 1]])
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to ``depth``; 0 for the first."""
    eight = eight_bytes(data)
    past = len(eight) - 1
    shared = np.zeros(len(order), np.int64)
    open_at = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        left, right = (eight[np.minimum(order[at] + offset, past)] for at in (open_at - 1, open_at))
        apart = left ^ right
        done = apart != 0
        ended = open_at[done]
        highest = np.frexp(apart[done].astype(np.float64))[1]  # up to rounding, which a second look settles
        highest = np.where((apart[done] >> np.minimum(highest - 1, 63).astype(np.uint64)) == 0, highest - 1, highest)
        shared[ended] = offset + (64 - highest) // 8
        open_at = open_at[~done]
        shared[open_at] = offset + 8
    return np.minimum(shared, depth)
