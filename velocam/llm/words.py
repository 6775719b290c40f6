"""Vectorised word splitting and hashing over UTF-8 text.

A word is a longest run of bytes other than space and 0x09-0x0D; A-Z count as
a-z. Texts are handled as one byte buffer with document offsets, so a batch of
thousands of documents costs a handful of numpy passes and no Python string.
Hashes are 64-bit and depend on the word alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_517)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(n, BLOCK_BYTES)
    if "up" not in _powers or len(_powers["up"]) < size:
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        tables = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size > BLOCK_BYTES:  # a single very long text: not kept
            return tables
        _powers["up"], _powers["down"] = tables
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a string column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the documents between `offsets`.

    Returns the word hashes in text order, the index of each document's first
    word (with the total at the end), and each word's first and last byte
    position in `data`.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    block = data[low:high]
    inside = ~_SPACE[block]
    cuts = offsets[:-1][np.diff(offsets) > 0] - low
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = cuts[cuts > 0] - 1
    last[ends] = inside[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _power_tables(len(block))
    sums = _BYTE_VALUES[block]
    sums *= up[: len(block)]
    np.cumsum(sums, out=sums)
    words = sums[stops]
    words[starts > 0] -= sums[starts[starts > 0] - 1]
    words *= down[starts]
    words = mix(words ^ (stops - starts + 1).astype(np.uint64))
    return words, np.searchsorted(starts, offsets - low), starts + low, stops + low


def text_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch into document ranges of `size` bytes at most; a longer text is
    a range of its own."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        to = min(max(to, at + 1), n)
        yield at, to
        at = to
