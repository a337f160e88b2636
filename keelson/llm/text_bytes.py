"""Vectorised word and byte hashing over batches of texts.

Texts arrive in Arrow batches; all work is numpy over their UTF-8 bytes, in
slices of about a megabyte, so memory follows the slice and not the batch.
A word is a maximal run of ASCII digits, ASCII letters (lower-cased) and
non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _word_codes() -> np.ndarray:
    """A random code per byte; 0 for separators, equal codes for A-Z and a-z."""
    codes = BYTE_CODES.copy()
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    keep = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        keep[first:last + 1] = True
    return np.where(keep, codes, np.uint64(0))


WORD_CODES = _word_codes()


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to a few slices."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        steps = np.full(size, base % (1 << 64), np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hashes`` reads any span's hash from it."""
    sums = np.empty(len(codes) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes * powers(BASE, len(codes)), dtype=np.uint64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), independent of where the span lies."""
    back = powers(pow(BASE, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts])


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, byte offset per row and the end) per slice.

    A null text counts as empty.  A text longer than the slice size is a slice
    of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray,
               codes: np.ndarray = WORD_CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and hashes of all words, and the word offsets per text."""
    coded = codes[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = coded != 0
    opens = inside[1:] & ~inside[:-1]
    closes = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]  # a word never runs from one text into the next
    opens[cuts] = inside[cuts + 1]
    closes[cuts] = inside[cuts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    hashes = span_hashes(prefix_hashes(coded), starts, ends)
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i:i + n]
    return mix(total)


def window_rows(word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words of the windows that lie within one text, and their texts."""
    counts = np.maximum(np.diff(word_offsets) - size + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(texts)) - first[texts] + word_offsets[:-1][texts], texts
