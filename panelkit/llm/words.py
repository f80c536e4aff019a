"""Words of whole Arrow batches as NumPy arrays, hashed without a Python loop.

A batch of texts is one byte buffer. Word bounds come from a 256-entry table of
word bytes, and each word gets a 64-bit hash of its bytes from prefix sums of a
polynomial, so the cost is a few array passes per byte however many texts or
words there are. The hash of a word depends on its bytes alone: not on its place,
the batch or the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
#: Text that is turned into arrays at a time.
BATCH_BYTES = 4 << 20

_random = np.random.RandomState(20240229)
_BYTE_VALUE = _random.randint(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = 0xD6E8FEB86659FD93


def word_bytes(separators: bytes) -> np.ndarray:
    """Table of the bytes that belong to words: all but the separators."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but space and the controls from tab to carriage return.
SPACED = word_bytes(b" \t\n\x0b\x0c\r")


@dataclass
class Words:
    """Words of a batch: byte bounds in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # one longer than the texts; text i has the words first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of every window of ``size`` words inside one text."""
        ends = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(ends)) + size <= ends)
        return at, mix(sequence_hashes(self.hash, size)[at])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def sequence_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` values from each position on; positions near the end are not meant to be read."""
    done, length, part, width = np.zeros_like(h), 0, h, 1
    while size:
        if size & 1:
            done = done * np.uint64(pow(_WORD_BASE, width, 1 << 64)) + _shifted(part, length)
            length += width
        size >>= 1
        if size:
            part = part * np.uint64(pow(_WORD_BASE, width, 1 << 64)) + _shifted(part, width)
            width *= 2
    return done


def _shifted(a: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(a)
    if by < len(a):
        out[: len(a) - by] = a[by:]
    return out


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, SEGMENT_BYTES + 1), _powers(_BASE_INVERSE, SEGMENT_BYTES + 1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, null ones empty, and their offsets."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of text in ``column``, so that arrays over them stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                yield batch.slice(low, high - low)


def openings(words: Words, sizes: tuple[int, ...] = (4, 5, 6)) -> list[np.ndarray]:
    """The first bytes of every word as numbers, one array per size (8 at most); a shorter word counts whole."""
    value, found = np.zeros(len(words.start), np.uint64), []
    for k in range(max(sizes)):
        at = words.start + k
        byte = words.data[np.minimum(at, words.end - 1)].astype(np.uint64)
        value = np.where(at < words.end, (value << np.uint64(8)) | byte, value)
        if k + 1 in sizes:
            found.append(value)
    return found


def _lowered(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    n = len(data)
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words_of(texts: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Words of all texts; ``lower`` first turns A-Z into a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _lowered(data)
    inside = table[data]
    opens, closes = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    opens[:-1] = inside
    opens[1:-1] &= ~inside[:-1]
    closes[1:] = inside
    closes[1:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]] if len(cuts) else cuts
    opens[cuts] = closes[cuts] = True  # words of neighbouring texts that touch
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # segments of whole words keep the temporary arrays small
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + SEGMENT_BYTES, "right")))
        hashes[at:to] = _hashes(data[low : end[to - 1]], start[at:to] - low, end[at:to] - low)
        at = to
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))
