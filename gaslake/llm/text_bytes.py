"""Whole texts as byte arrays, cut into blocks that bound a task's memory.

The classifiers read character n-grams and byte statistics, which are sums
over a text.  A column of texts is therefore walked in blocks of a few
megabytes: short texts share a block, a long text spans several, cut at a
space where there is one, and callers add up what the blocks give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = 32

# Lower-cases A-Z and keeps letters and non-ASCII bytes; every other byte becomes a space.
LETTERS = np.full(256, SPACE, np.uint8)
LETTERS[0x80:] = np.arange(0x80, 0x100)
LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
# The same, keeping digits.
ALNUM = LETTERS.copy()
ALNUM[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)


@dataclass
class Block:
    """Bytes of some texts (or of a piece of one), each followed by a space."""

    data: np.ndarray
    starts: np.ndarray  # where each text's bytes begin in data
    rows: np.ndarray  # the row of each text


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Walk a column of texts; null and empty texts appear in no block."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    space = np.array([SPACE], np.uint8)
    parts: list[np.ndarray] = []
    sizes: list[int] = []
    rows: list[int] = []
    held = 0

    def block() -> Block:
        ends = np.cumsum(sizes)
        return Block(np.concatenate(parts), ends - sizes, np.array(rows))

    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while start < end:
            stop = min(end, start + block_bytes)
            if stop < end:
                spaces = np.flatnonzero(data[start:stop] == SPACE)
                stop = start + int(spaces[-1]) + 1 if len(spaces) else stop
            parts += [data[start:stop], space]
            sizes.append(stop - start + 1)
            rows.append(row)
            held += sizes[-1]
            start = stop
            if held >= block_bytes:
                yield block()
                parts, sizes, rows, held = [], [], [], 0
    if rows:
        yield block()


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are not spaces."""
    inside = np.concatenate(([False], data != SPACE, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def ngram_buckets(data: np.ndarray, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all byte n-grams within a word, with their positions.

    An n-gram may begin or end with the space beside its word, which marks
    prefixes and suffixes, but never spans a space.
    """
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.full(n, size, np.uint32)
    for k in range(size):
        code = code * np.uint32(0x01000193) + data[k:k + n]
    gaps = np.concatenate(([0], np.cumsum(data == SPACE, dtype=np.int32)))
    at = np.flatnonzero(gaps[size - 1:size - 1 + n] == gaps[1:n + 1])
    return mixed(code[at], buckets), at


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 32-bit code of every word, equal for equal words."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    place = np.arange(len(data)) - np.repeat(
        np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    powers = np.cumprod(np.full(256, 0x01000193, np.uint32), dtype=np.uint32)
    value = np.where(data == SPACE, 0, data.astype(np.uint32) * powers[place & 255] + (place >> 8).astype(np.uint32))
    return np.add.reduceat(value.astype(np.uint32), starts, dtype=np.uint32)


def mixed(code: np.ndarray, buckets: int) -> np.ndarray:
    """Spread 32-bit codes over a power of two of buckets."""
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (code >> np.uint32(33 - buckets.bit_length())).astype(np.int64)
