"""Words and lines of whole columns of text at once, with numpy.

Spark hands a task Arrow columns, in which the texts lie one after the other as
UTF-8 bytes.  The functions here find and hash all words or lines of such a
column without a Python object for each.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.arrays import mix, ranges

CHUNK_BYTES = 1 << 19

_U = np.uint64
_EVERY_BIT = _U(2**64 - 1)


@dataclass
class Texts:
    """The bytes of a text column; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        """Read a string column; null texts count as empty.  ``lower`` turns A-Z into a-z."""
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        held = column.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
        data = data[offsets[0] : offsets[-1]]
        return cls(data | (data - np.uint8(65) < 26).view(np.uint8) << 5 if lower else data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.offsets])

    @cached_property
    def is_space(self) -> np.ndarray:
        return (self.data == 0x20) | (self.data - np.uint8(9) < 5)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and ends."""
        n, inside = len(self.data), ~self.is_space
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, last = np.ones(n, bool), np.ones(n, bool)
        first[1:] = self.is_space[:-1]
        last[:-1] = self.is_space[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        first[inner] = True
        last[inner - 1] = True
        return np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of text i are numbers ``word_offsets[i]`` to ``word_offsets[i + 1]``."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each line; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate((self.offsets[:-1], breaks + 1)))
        ends = np.sort(np.concatenate((breaks, self.offsets[1:])))
        owner = np.repeat(np.arange(len(self)), 1 + self.per_text(self.data == 10))
        return starts, ends, owner

    @cached_property
    def _from_byte(self) -> np.ndarray:
        """The eight bytes from each byte on, as one number; zeros follow the last byte."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges, equal for equal bytes wherever they stand.

        Each block of eight bytes is mixed with its place in the range before all
        blocks are added, so no regular exchange of blocks leaves the sum as it was.
        """
        lengths = (ends - starts).astype(np.int64)
        sums = _mixed(self._from_byte[starts], lengths, np.zeros(1, np.int64))
        longer = np.flatnonzero(lengths > 8)
        if len(longer):
            blocks = (lengths[longer] - 1) >> 3
            place = ranges(np.ones_like(blocks), blocks)
            at = np.repeat(starts[longer], blocks) + 8 * place
            rest = _mixed(self._from_byte[at], np.repeat(lengths[longer], blocks) - 8 * place, place)
            sums[longer] += np.add.reduceat(rest, np.cumsum(blocks) - blocks)
        return mix(sums + lengths.astype(_U))


def _mixed(blocks: np.ndarray, left: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Mix blocks, of which ``left`` bytes belong to the range, with their place in it."""
    held = np.where(left > 0, blocks & (_EVERY_BIT >> (_U(8) * (8 - np.clip(left, 1, 8)).astype(_U))), _U(0))
    return mix(held ^ mix(place.astype(_U) + _U(0x9E3779B97F4A7C15)))


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive word hashes; fewer words give none."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.zeros(n, _U)
    for i in range(k):
        out = (out + words[i : i + n]) * _U(0xD6E8FEB86659FD93)
        out ^= out >> _U(32)
    return mix(out)


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a chunk's texts hold about ``size`` bytes, or are one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(total):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
