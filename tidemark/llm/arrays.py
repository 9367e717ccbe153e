"""Numpy helpers: hashing numbers, joining ranges, and a hash table for whole arrays of keys."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that similar numbers get unlike hashes."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Lookup:
    """A hash table from 64-bit numbers other than 0 to small ones, for whole arrays of keys."""

    def __init__(self, missing: int, slots: int = 1 << 16):
        self.missing, self.size = missing, 0
        self.keys, self.values = np.zeros(slots, np.uint64), np.full(slots, missing, np.int32)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are new and all different."""
        self.size += len(keys)
        if 3 * self.size > len(self.keys):
            held = self.keys != 0
            keys, values = np.concatenate((self.keys[held], keys)), np.concatenate((self.values[held], values))
            self.__init__(self.missing, 1 << (4 * self.size).bit_length())
            self.size = len(keys)
        last = len(self.keys) - 1
        at = (mix(keys) & np.uint64(last)).astype(np.int64)
        while len(keys):
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]  # of keys that meet in a free slot, the last gets it
            placed = self.keys[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & last

    def get(self, keys: np.ndarray) -> np.ndarray:
        last = len(self.keys) - 1
        at = (mix(keys) & np.uint64(last)).astype(np.int64)
        held, out = self.keys[at], self.values[at]
        wrong = held != keys
        out[wrong] = self.missing
        look = np.flatnonzero(wrong & (held != 0))
        while len(look):
            at[look] = (at[look] + 1) & last
            held = self.keys[at[look]]
            hit = held == keys[look]
            out[look[hit]] = self.values[at[look[hit]]]
            look = look[~hit & (held != 0)]
        return out
