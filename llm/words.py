"""Vectorised word hashing of Arrow text columns.

Words are maximal runs of bytes other than space and the control characters 9 to 13.
All functions work on whole texts, in slices of a few megabytes so that memory stays
bounded however large an Arrow batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASHED_BYTES = 256 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that equal sums of different values are a matter of chance."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 places where its texts begin; null reads as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")  # a copy of all texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of whole texts that hold about `limit` bytes; a longer text has a range of its own."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, min(end, len(texts))
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end byte) of each word, and the n + 1 places where each text's words begin."""
    space = _SPACE[data]
    begins = ~space
    ends = begins.copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    if len(data):
        cut = np.zeros(len(data), bool)
        cut[inner] = True
        begins[1:] &= space[:-1] | cut[1:]
        ends[:-1] &= space[1:] | cut[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes from `first`, in ascending order, to before `last`.

    The sums over bytes take some 30 times the text, so they are made for a small piece at a time.
    """
    out = np.empty(len(first), np.uint64)
    cuts = np.searchsorted(first, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            start, end = first[a], last[a:b].max()
            begins, ends = first[a:b] - start, last[a:b] - start
            total = np.zeros(end - start + 1, np.uint64)
            np.cumsum(_BYTE_CODE[data[start:end]] * powers(_BASE, end - start), out=total[1:])
            out[a:b] = (total[ends] - total[begins]) * powers(_INVERSE, end - start)[begins] + (ends - begins).astype(np.uint64)
    return mix(out)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the n + 1 places where each text's words begin.

    `lower` folds A-Z to a-z first.
    """
    data, offsets = text_bytes(texts)
    first, last, places = word_spans(data, offsets)
    if not len(first):
        return np.zeros(0, np.uint64), places
    if lower:
        data = LOWER[data]
    return span_hashes(data, first, last), places


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive words; entry i covers words i to i + width - 1."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, weight = np.zeros(n, np.uint64), powers(_BASE, width)
    if width <= 8:
        for j in range(width):
            out += hashes[j: j + n] * weight[j]
        return mix(out)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=total[1:])
    return mix((total[width:] - total[:-width]) * powers(_INVERSE, n))


def inside(places: np.ndarray, width: int) -> np.ndarray:
    """Which runs of `width` words, numbered by first word, stay within one text."""
    n = int(places[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    ends = np.repeat(places[1:], np.diff(places))[:n]
    return np.arange(n) + width <= ends
