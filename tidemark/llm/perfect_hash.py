"""A minimal perfect hash over 64-bit keys: n different keys get the slots 0 to n-1, for about four bits a key.

Level by level, every key still left takes a place in a bit array twice as long as their number. Keys that are
alone in their place stay there; the others go on to the next level. A key's slot is the number of places taken
before its own. Keys outside the set get a slot too, or -1, so whoever looks them up must verify what the slot holds.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = 64


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(keys + np.uint64(level + 1) * _STEP) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Built from different keys by `PerfectHash.of`, and restored from the bits of its levels."""

    def __init__(self, bits: list[bytes]):
        self.bits = bits
        self._levels, taken = [], 0
        for level in bits:
            words = np.frombuffer(level, np.uint64)
            ahead = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self._levels.append((words, taken + ahead - np.bitwise_count(words)))
            taken += int(ahead[-1])
        self.size = taken

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys repeat")
        bits = []
        while len(keys):
            size = _WORD * (1 + 2 * len(keys) // _WORD)
            places = _places(keys, len(bits), size)
            alone = np.bincount(places, minlength=size) == 1
            bits.append(np.packbits(alone, bitorder="little").tobytes())
            keys = keys[~alone[places]]
        return cls(bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; -1 for some keys outside the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (words, ahead) in enumerate(self._levels):
            places = _places(keys[left], level, _WORD * len(words))
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            taken = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[taken]] = ahead[places[taken] >> 6] + before[taken]
            left = left[~taken]
        return found
