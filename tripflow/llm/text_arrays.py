"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Words and shingles are named by
64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
"""Texts are handled in runs of about this many bytes, so memory does not grow with the batch."""

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 3
_BYTE_CODES = np.random.RandomState(20190101).randint(0, 1 << 62, 256).astype(np.uint64) * np.uint64(
    4
) + np.uint64(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORD_CODES = _BYTE_CODES[_FOLD]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0xD1342543DE82EF95)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 1 << 16)
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (
                np.concatenate(
                    [np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, b & _MASK, np.uint64))]
                )
                for b in (_BASE, inverse)
            )
        return self.up, self.down


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal inputs stay equal and others look random."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; one row at least."""
    _, offsets = utf8(batch.column(column))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


@dataclass
class Words:
    """Words of some texts: byte range and hash of each, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def prefix_codes(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Running polynomial hash of ``data``: ``span_codes`` turns two entries into a span's hash."""
    up, _ = _POWERS.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=out[1:])
    return out


def span_codes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end); equal bytes have equal hashes wherever they stand."""
    _, down = _POWERS.upto(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of the texts that lie at ``offsets`` in ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    code = span_codes(prefix_codes(data, _WORD_CODES), start, end)
    return Words(start, end, code, np.searchsorted(start, offsets))


def shingles(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and where each text's begin.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    n = w.counts()
    many = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    first = np.concatenate([[0], np.cumsum(many)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - w.first[:-1], many)
    length = np.repeat(np.minimum(n, size), many)
    code = length.astype(np.uint64)
    padded = np.concatenate([w.code, np.zeros(size, np.uint64)])
    for k in range(size):
        code = code * _STEP + np.where(length > k, padded[at + k], np.uint64(0))
    return mix(code), first


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    codes, first = shingles(words(*utf8(column)), size)
    return [np.unique(codes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def window_minima(codes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that hold the smallest code of some window of ``width`` codes in their text.

    ``first`` says where each text's codes begin. Returns the positions and the first and
    last start of the windows that each is the minimum of. Which position wins depends on
    the codes in the window alone, so equal text passages choose equal positions.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < width:
        return none, none, none
    bits = np.uint64(max(1, int(len(codes)).bit_length()))
    packed = (codes >> bits) << bits | np.arange(len(codes), dtype=np.uint64)
    rows = -(-len(codes) // width)
    grid = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    grid[: len(codes)] = packed
    grid = grid.reshape(rows, width)
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(grid, axis=1).ravel()
    starts = len(codes) - width + 1
    low = np.minimum(after[:starts], before[width - 1 : width - 1 + starts]) & ((np.uint64(1) << bits) - np.uint64(1))
    inside = np.ones(starts, bool)
    for edge in first[1:-1]:
        inside[max(0, edge - width + 1) : edge] = False
    start = np.flatnonzero(inside)
    low = low[start].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (start[1:] != start[:-1] + 1)])) if len(low) else none
    last = np.concatenate([new[1:], [len(low)]])[: len(new)] - 1
    return low[new], start[new], start[last]
