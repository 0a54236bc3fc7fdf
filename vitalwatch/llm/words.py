"""Words of whole Arrow string columns as numpy arrays, a bounded slice at a time.

A word is a run of bytes that are not ASCII white space (space and
U+0009 to U+000D). Hashes are polynomial over the UTF-8 bytes, taken from
prefix sums, so a slice costs a few vector passes however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Work on a slice takes a hundred times its size or more in memory; longer ones are no faster.
SLICE_BYTES = 1 << 18
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            grown = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                powers = np.full(size, base & _MASK, np.uint64)
                powers[0] = 1
                grown.append(np.multiply.accumulate(powers))
            self.up, self.down = grown
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class SpanHasher:
    """64-bit hashes of any byte spans of one buffer."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


@dataclass
class WordSlice:
    """Some rows of a column: word ``w`` spans ``start[w]:end[w]`` of ``data``; row ``r`` has words ``first[r]:first[r + 1]``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return SpanHasher(LOWER[self.data] if fold_case else self.data)(self.start, self.end)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets, bytes) of runs of rows; null counts as empty, a row is never cut."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield at, offsets[at : to + 1] - offsets[at], data[offsets[at] : offsets[to]]
        at = to


def word_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[WordSlice]:
    """The words of every row, in slices of about ``slice_bytes`` of text."""
    for row, offsets, data in text_slices(texts, slice_bytes):
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = ~SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        inside = word[1:-1]
        start = np.flatnonzero(inside & (~word[:-2] | cut[:-1]))
        end = np.flatnonzero(inside & (~word[2:] | cut[1:])) + 1
        yield WordSlice(row, data, offsets, start, end, np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words; one fewer run for each word less than ``size``."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    return mix(total)


def shingle_sets(part: WordSlice, size: int, fold_case: bool = True) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingles of ``size`` words; a shorter row's whole sequence is its one shingle."""
    words = part.hashes(fold_case)
    runs = window_hashes(words, size)
    for a, b in zip(part.first[:-1].tolist(), part.first[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield window_hashes(words[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0]
