"""Vectorised scans over the UTF-8 bytes of Arrow text columns.

Words, lines and passages of many documents are located and hashed with numpy
in one go, so a scan costs a fixed number of array passes and no Python step
per word.  Hashes are 64-bit: equal strings always agree, different strings
agree with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (first row, end row, bytes, row bounds).

    A longer text forms a run of its own; nulls count as empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, raw[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.empty(size, np.uint64)
    out[0] = 1
    done = 1
    while done < size:
        step = min(done, size - done)
        np.multiply(out[:step], np.uint64(pow(base, done, 1 << 64)), out=out[done : done + step])
        done += step
    return out


def powers(base: int, size: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; sizes are rounded up so that the table is reused."""
    return _powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class SpanHasher:
    """Hashes any byte range of a block in constant time from one running sum."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        spread = mix(np.arange(1, 257, dtype=np.uint64))
        np.cumsum(spread[data] * powers(_BASE, len(data) + 1)[:-1], out=self._sums[1:])
        self._inverse = powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes, by its start."""
        if len(self._sums) <= size:
            return np.zeros(0, np.uint64)
        sums = self._sums[size:] - self._sums[:-size]
        return mix(sums * self._inverse[: len(sums)] + np.uint64(size))


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run ends where its text does."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[bounds[:-1][bounds[:-1] < len(inside)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs without ASCII white space."""
    return runs(~IS_SPACE[data], bounds)


def owners(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The row that holds each byte position."""
    return np.searchsorted(bounds, positions, "right") - 1


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Totals of a per-byte array for each row."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
