"""Hamming-distance links between many 64-bit fingerprints, compared bit-sliced.

Fingerprints lie in vertical bit planes: word ``w`` of plane ``b`` holds bit
``b`` of 64 neighbouring fingerprints.  One XOR with a query's bit gives 64
difference bits at once, a carry-save counter adds them up, and a block of 64
is abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import numpy as np

WORD = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Query-block comparisons that are in memory at a time.
CHUNK = 1 << 16


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """``(64, words)`` planes of a uint64 array; the last word is padded with zeros."""
    words = -(-len(prints) // WORD)
    padded = np.zeros(words * WORD, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return packed.view(np.uint64).reshape(64, words)


def _low_bits(n: np.ndarray) -> np.ndarray:
    """Words whose lowest ``n`` bits are set, ``n`` from 0 to 64."""
    n = n.astype(np.uint64)
    return np.where(n >= 64, ALL, (np.uint64(1) << (n & np.uint64(63))) - np.uint64(1))


def _near(prints, planes, query, word, wanted, radius):
    """Of each (query, word) the bits in ``wanted`` whose distance is within ``radius``."""
    counters = [np.zeros(len(query), np.uint64) for _ in range((radius + 1).bit_length())]
    over, own = ~wanted, prints[query]
    for b in range(64):
        carry = planes[b][word] ^ (np.uint64(0) - ((own >> np.uint64(b)) & np.uint64(1)))
        for k, c in enumerate(counters):
            counters[k], carry = c ^ carry, c & carry
        reached = carry
        full = ALL
        for k, c in enumerate(counters):
            full = full & (c if (radius + 1) >> k & 1 else ~c)
        over = over | full | reached
        if b % 8 == 7:
            live = over != ALL
            if not live.all():
                query, word, over, own = query[live], word[live], over[live], own[live]
                counters = [c[live] for c in counters]
                if not len(query):
                    break
    return query, word, ~over


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a`` and ``b``; ``root`` points to the smallest member of each set."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root[:] = root[root]


def linked_groups(group: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Position of each fingerprint's smallest partner, over chains of links within its group.

    ``group`` is sorted; only fingerprints of one group are compared.
    """
    n = len(prints)
    root = np.arange(n)
    if n < 2:
        return root
    planes = bit_planes(prints)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
    query = np.flatnonzero(ends - np.arange(n) > 1)
    first = (query + 1) // WORD
    blocks = (ends[query] - 1) // WORD - first + 1
    done = np.r_[0, np.cumsum(blocks)]
    for at in range(0, int(done[-1]), CHUNK):
        pair = np.arange(at, min(at + CHUNK, int(done[-1])))
        k = np.searchsorted(done, pair, "right") - 1
        q, w = query[k], first[k] + pair - done[k]
        wanted = _low_bits(np.minimum(ends[q] - w * WORD, WORD)) & ~_low_bits(np.clip(q + 1 - w * WORD, 0, WORD))
        q, w, near = _near(prints, planes, q, w, wanted, radius)
        if len(q):
            hit, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            _join(root, q[hit], w[hit] * WORD + bit)
    return root
