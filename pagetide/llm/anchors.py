"""Choose positions in texts by content alone, so that equal passages get the same ones."""

from __future__ import annotations

import numpy as np

_FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5]


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of ``size`` values, from running minima over doubling reaches."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on."""
    n = len(data) - 31
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_FACTORS):
        part = eight[8 * k : 8 * k + n] * np.uint64(factor)
        part ^= part >> np.uint64(29)
        total += part
        total *= np.uint64(_FACTORS[3 - k] | 1)
    total ^= total >> np.uint64(32)
    return total


def windows(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Group the windows of ``length`` bytes by their anchor: (anchor, its hash, first window start, last window start).

    A window's anchor is the 32 bytes inside it with the smallest hash, the leftmost
    of equals, so equal windows have it at the same distance from their start.
    No window reaches from one text into the next.
    """
    hashes = gram_hashes(data)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    bits = np.uint64(len(hashes).bit_length())
    ranked = hashes >> bits << bits
    ranked |= np.arange(len(hashes), dtype=np.uint64)
    anchor = sliding_minimum(ranked, length - 31) & ((np.uint64(1) << bits) - np.uint64(1))
    new = np.ones(len(anchor), bool)
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:])
    # The texts' first windows open groups of their own, and windows that cross into the next text form groups to drop.
    cut = np.concatenate([bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1])])
    new[cut[cut < len(anchor)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    row = np.searchsorted(bounds, first, "right") - 1
    inside = first + length <= bounds[row + 1]
    first, last = first[inside], last[inside]
    anchor = anchor[first].astype(np.int64)
    return anchor, hashes[anchor], first, last
