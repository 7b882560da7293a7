"""Hashes of the words of many texts at once, for use inside tasks.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed
and carriage return. The bytes of a whole Arrow column are hashed with numpy, in
blocks of bounded size, without a Python object for any word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Random odd numbers for the 256 byte values, the same in every process.
BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_BYTES = BYTES.copy()
LOWER_BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(length - 1, 0), FACTOR)]), dtype=np.uint64)


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts in them; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None and offsets[-1] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start of each word, end of each word, words of each text)."""
    data, offsets = column_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return data, none, none, np.zeros(len(texts), np.int64)
    inside = ~BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of all texts in order, words of each text); ``lower`` reads A-Z as a-z."""
    data, starts, ends, counts = word_bounds(texts)
    table = LOWER_BYTES if lower else BYTES
    hashes = np.empty(len(starts), np.uint64)
    powers = _powers(int((ends - starts).max(initial=1)))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES)))
        base = starts[at]
        block = table[data[base : ends[to - 1]]]
        block[BLANK[data[base : ends[to - 1]]]] = 0
        own = starts[at:to] - base
        place = np.arange(len(block)) - np.repeat(own, np.diff(np.append(own, len(block))))
        block *= powers[np.minimum(place, len(powers) - 1)]
        hashes[at:to] = np.add.reduceat(block, own)
        at = to
    return mix(hashes), counts


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring words, texts' ends ignored."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total *= FACTOR
        total += hashes[k : k + n]
    return mix(total)


def run_starts(counts: np.ndarray, width: int) -> np.ndarray:
    """Which words start a run of ``width`` words within their text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.flatnonzero(np.arange(len(ends)) + width <= ends)
