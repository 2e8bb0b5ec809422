"""Suffix order of byte texts by two-stage sorting.

A suffix that is smaller than its successor is *sorted* directly; every other
suffix is *induced*: scanning the sorted suffixes from the smallest, the one
that starts a byte earlier takes the next free place in its own first byte's
bucket.  Both stages work on whole NumPy arrays, one bucket at a time.
"""

from __future__ import annotations

import numpy as np


def windows(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes at each position as one comparable value each.

    Bytes past the end count as zeros.
    """
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"S{width}", padded, strides=(1,))


def sorted_directly(data: np.ndarray, width: int) -> np.ndarray:
    """Which suffixes are smaller than their successors.

    A run of one byte that fills the whole ``width`` is sorted directly too,
    so that the answer depends on the first ``width`` bytes alone.
    """
    n = len(data)
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]) + 1, n)
    length = np.diff(ends, prepend=0)
    follows = np.append(data[ends[:-1]], 255)
    smaller = np.repeat(follows > data[ends - 1], length)
    smaller[-1] = True
    left = np.repeat(ends, length) - np.arange(n)
    return smaller | (left >= width)


def _direct_order(data: np.ndarray, places: np.ndarray, width: int
                  ) -> np.ndarray:
    """``places`` ordered by the ``width`` bytes that start there.

    The first eight bytes decide most of it; only ties compare whole windows.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,))
    key = words[places].astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    order = places[order]
    same = np.append(key[1:] == key[:-1], False)
    same[1:] |= same[:-1].copy()
    ties = order[same]
    order[same] = ties[np.argsort(windows(data, width)[ties], kind="stable")]
    return order


def suffix_order(data: np.ndarray, wanted: np.ndarray, width: int
                 ) -> np.ndarray:
    """Positions marked in ``wanted``, ordered by their first ``width`` bytes.

    The order is that of a suffix array restricted to these positions.
    """
    n = len(data)
    if not wanted.any():
        return np.zeros(0, np.int64)
    direct = sorted_directly(data, width)
    # An induced suffix needs its successors up to one sorted directly.
    anchors = np.flatnonzero(direct)
    last = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    reach = anchors[np.searchsorted(anchors, last)]
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, last, 1)
    np.add.at(steps, reach + 1, -1)
    needed = wanted | (np.cumsum(steps[:-1]) > 0)

    first = _direct_order(data, np.flatnonzero(needed & direct), width)
    bounds = np.searchsorted(data[first], np.arange(257))
    induced = needed & ~direct
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out: list[np.ndarray] = []

    def scan(part: np.ndarray, byte: int) -> np.ndarray:
        """Place the predecessors of ``part``; return those of this bucket."""
        before = part[part > 0] - 1
        before = before[induced[before]]
        heads = data[before]
        here = before[heads == byte]
        before, heads = before[heads > byte], heads[heads > byte]
        order = np.argsort(heads, kind="stable")
        before, heads = before[order], heads[order]
        cuts = np.flatnonzero(heads[1:] != heads[:-1]) + 1
        for group in np.split(before, cuts):
            if len(group):
                buckets[data[group[0]]].append(group)
        return here

    for byte in range(256):
        part = (np.concatenate(buckets[byte]) if buckets[byte]
                else first[:0])
        while len(part):
            out.append(part)
            part = scan(part, byte)
        part = first[bounds[byte]:bounds[byte + 1]]
        if len(part):
            out.append(part)
            scan(part, byte)
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefixes(data: np.ndarray, order: np.ndarray, width: int
                    ) -> np.ndarray:
    """Length of the prefix each ordered suffix shares with the one before.

    Lengths count up to ``width``; the first suffix has 0.
    """
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    words = np.ndarray(len(data) + width, "<u8", padded, strides=(1,))
    shared = np.zeros(len(order), np.int64)
    at = np.arange(1, len(order))
    for depth in range(0, width, 8):
        if not len(at):
            break
        differ = words[order[at] + depth] ^ words[order[at - 1] + depth]
        equal = differ == 0
        low = differ[~equal]
        low = low & (~low + np.uint64(1))
        shared[at[~equal]] = depth + np.log2(low.astype(np.float64)
                                             ).astype(np.int64) // 8
        at = at[equal]
    shared[at] = width
    return np.minimum(shared, width)
