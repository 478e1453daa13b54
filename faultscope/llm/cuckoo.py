"""A cuckoo filter: approximate membership for 64-bit hashes, with deletion."""

from __future__ import annotations

from typing import Iterable

import numpy as np

SLOTS, MOST_MOVES = 4, 500


class CuckooFilter:
    """16-bit fingerprints in buckets of four. Never misses a held hash; errs on about 1 in 8,000 others."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = len(table) - 1

    @classmethod
    def holding(cls, hashes: Iterable[int]) -> "CuckooFilter":
        """A filter of the hashes, doubled in size until all of them fit."""
        hashes = list(hashes)
        buckets = 1 << max(1, int(len(hashes) / SLOTS / 0.9)).bit_length()
        while True:
            made = cls(np.zeros((buckets, SLOTS), dtype=np.uint16))
            if all(made.add(h) for h in hashes):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _home(self, h: int) -> tuple[int, int]:
        return (h >> 16) & self.mask, (h & 0xFFFF) or 1

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def add(self, h: int) -> bool:
        """Insert a hash; False if the filter is too full, after which it must be rebuilt."""
        bucket, mark = self._home(h)
        for at in (bucket, self._other(bucket, mark)):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        for move in range(MOST_MOVES):
            slot = move % SLOTS
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
            at = self._other(at, mark)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def remove(self, h: int) -> None:
        """Delete one copy of a hash that was added."""
        bucket, mark = self._home(h)
        for at in (bucket, self._other(bucket, mark)):
            held = np.flatnonzero(self.table[at] == mark)
            if len(held):
                self.table[at, held[0]] = 0
                return

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each uint64 hash, whether it may have been added."""
        mark = (hashes & np.uint64(0xFFFF)).astype(np.int64)
        mark[mark == 0] = 1
        one = ((hashes >> np.uint64(16)) & np.uint64(self.mask)).astype(np.int64)
        two = one ^ (mark * 0x5BD1E995 & self.mask)
        return (self.table[one] == mark[:, None]).any(1) | (self.table[two] == mark[:, None]).any(1)
