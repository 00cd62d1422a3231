"""Vectorised hashing of the words of a batch of texts, for use inside Spark tasks.

A block holds the UTF-8 bytes of many texts end to end. A polynomial prefix
hash over the bytes gives the hash of any byte range with two lookups, and the
same construction over word hashes gives the hash of any run of words, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# A UTF-8 continuation byte does not start a character.
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            both = []
            for factor in (BASE, BASE_INVERSE):
                powers = np.full(size, factor, dtype=np.uint64)
                powers[0] = 1
                both.append(np.multiply.accumulate(powers))
            if size > 4 * BLOCK_BYTES:  # a very long text: do not keep its powers
                return both[0][:n], both[1][:n]
            self.up, self.down = both
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Sequence:
    """Hashes of contiguous ranges of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _POWERS.upto(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


class Block:
    """The words of some texts: byte ranges, hashes, and the words of each text.

    ``first[i]:first[i + 1]`` are the words of text ``i``. ``separators`` marks
    the bytes that are not part of a word.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = IS_SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        word = ~separators[self.data]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        opens[edges] = word[edges]
        closes[edges - 1] = word[edges - 1]
        self.is_word = word
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.bytes = Sequence((LOWER_CODES if lower else BYTE_CODES)[self.data])
        self.hashes = self.bytes.hashes(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        ends = np.repeat(self.first[1:], self.counts)
        starts = np.flatnonzero(np.arange(len(ends)) + size <= ends)
        return starts, Sequence(self.hashes).hashes(starts, starts + size)


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges between consecutive ``offsets``."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[offsets])


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``size`` bytes of text.

    A text is never cut; one longer than that makes a part of its own.
    """
    for batch in batches:
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, start = 0, 0
        for i, n in enumerate(lengths.tolist()):
            if total and total + n > size:
                yield batch.slice(start, i - start)
                total, start = 0, i
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)
