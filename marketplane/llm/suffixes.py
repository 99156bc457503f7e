"""Two-stage suffix sorting of selected stretches of a text, to find strings that occur more than once."""

from __future__ import annotations

import numpy as np

# Ends every stretch; no UTF-8 text contains this byte.
END = 0xFF
_KEYS = 4  # eight-byte keys compared in one round


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether the suffix from each position sorts before the one from the next position."""
    change = np.flatnonzero(np.diff(data.astype(np.int16)))
    following = np.searchsorted(change, np.arange(len(data)))
    known = np.append(data[change + 1] > data[change], False) if len(change) else np.zeros(1, bool)
    return known[np.minimum(following, len(known) - 1)]


def sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in order of the ``depth`` bytes from each on; only positions that still tie are looked at again."""
    padded = np.concatenate([data, np.full(depth + 8 * _KEYS + 8, END, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    key = lambda at: np.ascontiguousarray(words[at]).view(">u8").ravel().astype(np.uint64)
    order = starts[np.argsort(key(starts), kind="stable")]
    first = key(order)
    group = np.concatenate([[0], np.cumsum(first[1:] != first[:-1])]) if len(order) else np.zeros(0, np.int64)
    tied = np.arange(len(order))
    for done in range(8, depth, 8 * _KEYS):
        size = np.bincount(group)
        still = size[group] > 1
        tied, group = tied[still], group[still]
        if not len(tied):
            break
        at = order[tied]
        keys = [key(at + done + 8 * k) for k in range(_KEYS)]
        ranked = np.lexsort((*keys[::-1], group))
        order[tied] = at[ranked]
        new = np.diff(group[ranked]) != 0
        for k in keys:
            new |= k[ranked][1:] != k[ranked][:-1]
        group = np.concatenate([[0], np.cumsum(new)])
    return order


def sort_suffixes(data: np.ndarray, chosen: np.ndarray, depth: int) -> np.ndarray:
    """All ``chosen`` positions (a mask) in order of the ``depth`` bytes from each on.

    Suffixes smaller than their successors are sorted directly.  The others are induced: going through the buckets of
    first bytes from low to high, each suffix puts the one that starts a byte earlier next in that one's bucket.  A
    chosen position that isn't smaller than its successor needs that successor among the chosen.
    """
    direct = smaller_than_next(data)
    seeds = sort_directly(data, np.flatnonzero(chosen & direct), depth)
    cuts = np.searchsorted(data[seeds], np.arange(257))
    induced = np.append(chosen & ~direct, False)  # the last entry stands for the position before the first
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        front = np.concatenate(buckets[byte]) if buckets[byte] else seeds[:0]
        parts = [front]
        while len(front):
            front = front[induced[front - 1] & (data[front - 1] == byte)] - 1
            parts.append(front)
        scanned = np.concatenate([*parts, seeds[cuts[byte] : cuts[byte + 1]]])
        out.append(scanned)
        before = scanned[induced[scanned - 1]] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        ends = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, ends) if len(before) else []:
            buckets[data[part[0]]].append(part)
    return np.concatenate(out)
