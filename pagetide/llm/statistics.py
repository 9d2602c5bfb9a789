"""Counts that describe how a text is written: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pagetide.llm import textscan

WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Further counts for the learned model.
MORE = ["n_chars", "n_upper", "n_digits", "n_marks", "n_lines", "n_distinct_words", "n_short_words"]


def _table(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL = _table("#*$%&|<>")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _table("0123456789")
_MARK = _table("!\"'()+-/:;=?@[\\]^_`{}~")
_CHAR = (np.arange(256) & 0xC0) != 0x80  # every byte but the continuation bytes


def _distinct(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Distinct (row, hash) pairs by row."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return np.bincount(rows[new], minlength=n_rows)


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a window found twice or more in their text."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= WINDOW:
        n = len(hashes) - WINDOW + 1
        within = rows[:n] == rows[WINDOW - 1 :]
        starts = np.flatnonzero(within)
        window = rows[starts].astype(np.uint64) + np.uint64(1)
        for k in range(WINDOW):
            window = textscan.mix(window * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + k])
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        twice = np.zeros(len(starts), bool)
        twice[1:] |= same
        twice[:-1] |= same
        at = starts[order[twice]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW, -1)
    return np.cumsum(covered)[:-1] > 0


def describe(texts: pa.Array) -> dict[str, np.ndarray]:
    """All counts for each text of a column, over the whole text; null texts count as empty.

    A duplicate line has a word and equals an earlier line of its text; the
    repeated words are those in windows of five words found twice or more in
    the text, the first occurrence included.
    """
    parts: list[dict[str, np.ndarray]] = []
    for first, end, data, bounds in textscan.blocks(texts):
        n_rows = end - first
        hasher = textscan.SpanHasher(data)
        starts, ends = textscan.words(data, bounds)
        rows = textscan.owners(starts, bounds)
        hashes = hasher(starts, ends)
        per_row = np.searchsorted(starts, bounds)
        breaks = data == 0x0A
        line_starts, line_ends = textscan.runs(~breaks, bounds)
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[filled], line_ends[filled]
        line_rows = textscan.owners(line_starts, bounds)
        n_lines = np.bincount(line_rows, minlength=n_rows)
        count = lambda table: textscan.sums_by_row(table[data], bounds)
        parts.append({
            "n_words": np.diff(per_row),
            "word_chars": count(_CHAR & ~textscan.IS_SPACE),
            "n_symbols": count(_SYMBOL),
            "n_dup_lines": n_lines - _distinct(hasher(line_starts, line_ends), line_rows, n_rows),
            "n_repeat_words": np.bincount(rows[_repeated(hashes, rows)], minlength=n_rows),
            "n_chars": count(_CHAR),
            "n_upper": count(_UPPER),
            "n_digits": count(_DIGIT),
            "n_marks": count(_MARK),
            "n_lines": n_lines,
            "n_distinct_words": _distinct(hashes, rows, n_rows),
            "n_short_words": np.bincount(rows[ends - starts <= 2], minlength=n_rows),
        })
    names = COUNTS + MORE
    if not parts:
        return {name: np.zeros(0, np.int64) for name in names}
    return {name: np.concatenate([p[name] for p in parts]).astype(np.int64) for name in names}
