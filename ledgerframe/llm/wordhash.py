"""Vectorised word and window hashing over Arrow text columns.

A helper for functions that Spark runs on Arrow batches. Texts are read from the
column's UTF-8 buffer in blocks of half a megabyte, so memory stays bounded by
the block size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        _powers[:] = [
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
            for b in (_BASE, _INVERSE)
        ]
    return _powers


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte spans in ``data`` and where each text begins."""

    rows: slice
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[i] .. first[i + 1] are the words of text i of the block

    def positions(self, size: int) -> np.ndarray:
        """Start positions of all runs of ``size`` words within one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.flatnonzero(np.arange(size, len(last) + size) <= last)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of all runs of ``size`` words within one text."""
        h = self.hashes if hashes is None else hashes
        n = len(h) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = h[:n].copy()
        for k in range(1, size):
            total *= _BASE
            total += h[k : k + n]
        at = self.positions(size)
        return at, mix(total[at])

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The text, counted from the block's first, that each word position belongs to."""
        return np.searchsorted(self.first, at, side="right") - 1


def _hash_block(data: np.ndarray, offsets: np.ndarray, rows: slice) -> Words:
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    n = len(data)
    edge = offsets[offsets < n]
    opens, closes = inside.copy(), inside.copy()
    if n:
        opens[1:] &= ~inside[:-1]
        opens[edge] = inside[edge]
        closes[:-1] &= ~inside[1:]
        last = edge[edge > 0] - 1
        closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(rows, data, hashes, starts, ends, np.searchsorted(starts, offsets))


def word_blocks(texts: pa.Array) -> Iterator[Words]:
    """The words of a string column in blocks; NULL counts as an empty text."""
    texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield _hash_block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], slice(row, end))
        row = end
