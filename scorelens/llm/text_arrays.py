"""Whole Arrow batches of text as numpy arrays.

Texts are read straight from an Arrow string column as one array of UTF-8 bytes plus row offsets, so
words, lines and their hashes are found for thousands of rows with a few array operations. Null text
counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([value < 0x80 and not chr(value).isalnum() for value in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended when a longer text comes."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            length = max(size, BLOCK_BYTES)
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(length, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up, cls.down


class Block(NamedTuple):
    """Consecutive rows of a batch: the rows' bytes, and where each row begins and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array) -> Iterator[Block]:
    """The rows of a string column in blocks of about ``BLOCK_BYTES`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        begin, end = int(offsets[row]), int(offsets[last])
        yield Block(row, data[begin:end], offsets[row : last + 1] - begin)
        row = last


def portions(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in ``column`` take about ``BLOCK_BYTES`` each, which bounds a worker's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        row = 0
        while row < len(ends):
            done = int(ends[row - 1]) if row else 0
            last = max(int(np.searchsorted(ends, done + BLOCK_BYTES, side="right")), row + 1)
            yield batch.slice(row, last - row)
            row = last


class Spans(NamedTuple):
    """Words or lines of a block: byte range, row and 64-bit content hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range that depends on its bytes only, not on its place."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(block: Block, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Spans:
    """Maximal runs of bytes that are not separators, within each row."""
    data = LOWER[block.data] if lower else block.data
    inside = ~separators[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[block.offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | row_start[1:-1]
    ends[:-1] &= ~inside[1:] | row_start[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(block.offsets, starts, side="right") - 1
    return Spans(starts, stops, row, span_hashes(data, starts, stops))


def lines(block: Block) -> Spans:
    """The non-empty pieces between line feeds, within each row."""
    feeds = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate([block.offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([block.offsets[1:], feeds]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    row = np.searchsorted(block.offsets, starts, side="right") - 1
    return Spans(starts, ends, row, span_hashes(block.data, starts, ends))


def windows(found: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word, and hash, of every run of ``size`` words within one row."""
    count = len(found.row) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(found.row[:count] == found.row[size - 1 :])
    total = np.zeros(len(first), np.uint64)
    for step in range(size):
        total = total * np.uint64(_BASE) + found.hashes[first + step]
    return first, mix(total)


def per_row(block: Block, flags: np.ndarray) -> np.ndarray:
    """How many of a row's bytes are flagged."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[block.offsets[1:]] - sums[block.offsets[:-1]]


def within_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal content in the same row."""
    return mix(hashes + row.astype(np.uint64) * np.uint64(_BASE))
