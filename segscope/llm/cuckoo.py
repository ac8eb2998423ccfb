"""A cuckoo filter: a small set of 64-bit keys that also forgets keys."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Moves before a table counts as full and doubles.
KICKS = 200


def marks(keys: np.ndarray) -> np.ndarray:
    """What is stored of each uint64 key: 32 bits, never zero."""
    return np.maximum(keys >> np.uint64(32), np.uint64(1))


class CuckooFilter:
    """Answers "surely absent" or "probably present" at four bytes a slot.

    Both buckets of a key follow from its stored mark alone, so the table can
    double without the keys.  Removing a key that was added never hides
    another one.  A key is wrongly reported at a rate of about
    ``len(self) / 2**32``.
    """

    def __init__(self, stored: bytes | None = None):
        slots = np.frombuffer(stored, "<u4") if stored else np.zeros(64 * SLOTS, "<u4")
        self.table = slots.reshape(-1, SLOTS).tolist()

    def __len__(self) -> int:
        return sum(m != 0 for bucket in self.table for m in bucket)

    def to_bytes(self) -> bytes:
        return np.array(self.table, "<u4").tobytes()

    def _homes(self, mark: int) -> tuple[int, int]:
        last = len(self.table) - 1
        first = mark * 0x9E3779B1 >> 16 & last
        return first, first ^ (mark * 0x85EBCA6B >> 20 & last | 1)

    def add(self, mark: int) -> None:
        home, other = self._homes(mark)
        for at in (home, other):
            if 0 in self.table[at]:
                self.table[at][self.table[at].index(0)] = mark
                return
        for kick in range(KICKS):
            bucket = self.table[home]
            mark, bucket[kick % SLOTS] = bucket[kick % SLOTS], mark
            home = next(h for h in reversed(self._homes(mark)) if h != home)
            if 0 in self.table[home]:
                self.table[home][self.table[home].index(0)] = mark
                return
        self._double()
        self.add(mark)

    def _double(self) -> None:
        held = [m for bucket in self.table for m in bucket if m]
        self.table = [[0] * SLOTS for _ in range(2 * len(self.table))]
        for m in held:
            self.add(m)

    def remove(self, mark: int) -> None:
        for at in self._homes(mark):
            if mark in self.table[at]:
                self.table[at][self.table[at].index(mark)] = 0
                return


def found(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """Which uint64 keys a stored filter may hold, all at once."""
    table = np.frombuffer(stored, "<u4").reshape(-1, SLOTS)
    last, mark = np.uint64(len(table) - 1), marks(keys)
    first = (mark * np.uint64(0x9E3779B1) >> np.uint64(16)) & last
    second = first ^ ((mark * np.uint64(0x85EBCA6B) >> np.uint64(20)) & last | np.uint64(1))
    wanted = mark.astype("<u4")[:, None]
    return (table[first] == wanted).any(axis=1) | (table[second] == wanted).any(axis=1)
