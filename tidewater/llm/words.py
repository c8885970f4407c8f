"""Words of whole Arrow text columns as numpy arrays.

Splitting and hashing run over the UTF-8 bytes of many texts at once, so no
Python object is made per word. Separators are ASCII, which makes splitting
bytes the same as splitting characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; bounds the numpy arrays (about 40 bytes per text byte).
SLICE_BYTES = 3 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Table over byte values: True for those in one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Space and the control characters from tab to carriage return.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
# Everything ASCII but digits and lower-case letters (texts are lower-cased first).
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
NEW_LINE = separators((0x0A, 0x0A))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values in which every bit depends on all others."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_BASE = 0xD6E8FEB86659FD93
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


class Words(NamedTuple):
    """Words of a batch of texts, in order.

    data: all text bytes; texts: where each text starts, and the end;
    starts, ends: byte bounds of each word; first: index of each text's first
    word, and the number of words.
    """

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.texts) - 1), self.counts)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none) and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    found = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return (_LOWER[found] if lower else found), at - at[0]


def split(data: np.ndarray, texts: np.ndarray, breaks: np.ndarray) -> Words:
    """Words between the bytes that the table `breaks` marks; none crosses two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts))


def words_of(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    return split(*text_bytes(texts, lower), breaks)


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal for equal words in any batch."""
    return range_hashes(_BYTE_CODES[words.data], words.starts, words.ends)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of the codes, equal for equal sequences wherever they lie."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=total[1:])
    found = total[ends]
    found -= total[starts]
    found *= _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64) * _GOLDEN)


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` consecutive codes, built by doubling; len(codes) - size + 1 of them."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    whole, covered, part, length = None, 0, codes, 1
    while True:
        if size & length:
            if whole is None:
                whole = part
            else:
                n = len(part) - covered
                whole = mix(whole[:n] * _GOLDEN + part[covered:])
            covered += length
        if covered == size:
            return whole[: len(codes) - size + 1]
        part = mix(part[:-length] * _GOLDEN + part[length:])
        length *= 2


def window_starts(words: Words, size: int) -> np.ndarray:
    """Indexes of the words at which a window of `size` words lies within one text."""
    at = np.arange(len(words.starts) - size + 1) if len(words.starts) >= size else np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], words.counts)[: len(at)]
    return at[at + size <= last]


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Marks the n words that lie in a window beginning at one of the starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype == bool else values.dtype)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def joined(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's kept words joined by one space: the bytes of all texts, and where each starts and ends."""
    mark = np.zeros(len(words.data) + 1, np.int8)
    starts, ends = (words.starts, words.ends) if keep is None else (words.starts[keep], words.ends[keep])
    lengths = ends - starts + 1
    out = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    mark[starts] += 1
    mark[ends] -= 1
    packed = np.full(out[-1], 0x20, np.uint8)
    place = np.ones(out[-1], bool)
    place[out[1:] - 1] = False
    # Neighbouring words of two texts may touch, which leaves the mark of both at 0.
    inside = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    packed[place] = words.data[inside]
    first = words.first if keep is None else np.concatenate([[0], np.cumsum(keep)])[words.first]
    start, end = out[first[:-1]], out[first[1:]]
    return packed, start, np.maximum(start, end - 1)


def joined_digests(words: Words, keep: np.ndarray | None = None) -> list[str]:
    """SHA-256 in hex of each text's kept words joined by one space."""
    packed, starts, ends = joined(words, keep)
    view = memoryview(packed)
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(starts, ends, strict=True)]


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows` rows and `limit` text bytes, or one row where that is longer."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < len(sizes):
            before = total[start - 1] if start else 0
            end = max(start + 1, min(start + rows, int(np.searchsorted(total, before + limit, "right"))))
            yield batch.slice(start, end - start)
            start = end

