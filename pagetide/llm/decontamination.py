"""Find passages of benchmark items in training documents, also where some words were replaced.

A spaced seed is a mask over consecutive words that looks at some places and
ignores the others, so a replaced word in an ignored place doesn't hide a match.
The seeds' hashes of all benchmark items are joined with those of every place in
every document.  Around each hit the item is laid over the document word by word,
and the overlap counts if enough of it agrees.

The benchmark is taken in blocks of a fixed size, each sent to all tasks; the
documents are only scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import textscan

#: Places that each seed looks at.  Together they hit every stretch of eight words or more of which at least
#: MIN_AGREEMENT agree, wherever the replaced words are.
SEEDS = [(0, 1, 2, 3, 4, 5), (0, 1, 2, 3, 5, 6), (0, 1, 4, 5, 6, 7), (0, 1, 3, 5, 7, 8), (0, 1, 3, 6, 7, 8)]
MIN_WORDS = 13
#: Items of fewer words must agree in all of them; the hash of all their words is a seed of its own.
SHORT_WORDS = 8
#: Items of fewer words than this are found only where they are the whole document.
LINE_WORDS = 4
MIN_AGREEMENT = 0.8
#: Words of the benchmark in one block: about 60 MB with its index.
BLOCK_WORDS = 1 << 20

# Letters, digits and everything outside ASCII make words, so punctuation never hides a match.
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_TABLE_BITS = 22


@dataclass(frozen=True)
class Index:
    """Word hashes of a block of items, one after the other, and where each seed hash occurs in them.

    ``short`` lists the lengths of the items that are found as a whole only.
    """

    items: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    table: np.ndarray
    short: list[int]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, letters A-Z lowered, and the words' bounds by row."""
    data = textscan.LOWER[data]
    starts, ends = textscan.runs(_IN_WORD[data], bounds)
    return textscan.SpanHasher(data)(starts, ends), np.searchsorted(starts, bounds)


def _seeds(words: np.ndarray, bounds: np.ndarray, short: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask the hashes and the places of its first word; no seed crosses from one text to the next.

    After the seeds come the runs of as many words as each short item has.
    """
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for k, mask in enumerate([*SEEDS, *map(range, short)]):
        n = max(len(words) - mask[-1], 0)
        total = np.full(n, k + 1, np.uint64)
        for place in mask:
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[place : place + n]
        within = np.flatnonzero(rows[:n] == rows[mask[-1] :][:n])
        yield textscan.mix(total[within]), within


def index(items: pa.Array, texts: pa.Array) -> Index:
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, data, bounds in textscan.blocks(texts):
        words, at = _words(data, bounds)
        hashes.append(words)
        sizes.append(np.diff(at))
    words, bounds = np.concatenate(hashes), np.cumsum(np.concatenate(sizes))
    lengths = np.diff(bounds)
    short = sorted({int(n) for n in lengths if 0 < n < SHORT_WORDS})
    found = list(_seeds(words, bounds, short))
    seeds, places = (np.concatenate([pair[i] for pair in found]) for i in (0, 1))
    order = np.argsort(seeds, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[seeds >> np.uint64(64 - _TABLE_BITS)] = True
    return Index(items, words, bounds, seeds[order], places[order], table, short)


def _overlap(same: np.ndarray, whole: int) -> tuple[int, int] | None:
    """The longest stretch, of enough words, in which at least MIN_AGREEMENT of the places agree."""
    if whole < SHORT_WORDS:
        return (0, whole) if len(same) == whole and same.all() else None
    least = min(MIN_WORDS, whole)
    if len(same) < least:
        return None
    cost = np.where(same, 1 - MIN_AGREEMENT, -MIN_AGREEMENT)
    total = np.round(np.concatenate([[0.0], np.cumsum(cost)]), 9)
    lowest = np.minimum.accumulate(total)
    best = None
    for end in np.flatnonzero(total[least:] >= lowest[: len(total) - least]) + least:
        start = int(np.searchsorted(-lowest, -total[end], "left"))
        if best is None or end - start > best[1] - best[0]:
            best = (start, int(end))
    return best


def overlaps(texts: pa.Array, benchmark: Index) -> list[tuple[int, int, int, int, float]]:
    """All overlaps as (row, item's place in the index, first word, number of words, share that agrees)."""
    out = []
    for first, _, data, bounds in textscan.blocks(texts):
        words, at = _words(data, bounds)
        candidates = []
        for seeds, places in _seeds(words, at, benchmark.short):
            likely = np.flatnonzero(benchmark.table[seeds >> np.uint64(64 - _TABLE_BITS)])
            low, high = (np.searchsorted(benchmark.seeds, seeds[likely], side) for side in ("left", "right"))
            count = high - low
            here = np.repeat(places[likely], count)
            there = benchmark.places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            item = np.searchsorted(benchmark.bounds, there, "right") - 1
            row = np.searchsorted(at, here, "right") - 1
            candidates.append(np.column_stack([row, item, here - (there - benchmark.bounds[item])]))
        for row, item, start in np.unique(np.concatenate(candidates), axis=0).tolist():
            low, high = benchmark.bounds[item : item + 2]
            a, b = max(start, at[row]), min(start + high - low, at[row + 1])
            if high - low < LINE_WORDS and (a, b) != (at[row], at[row + 1]):
                continue
            same = words[a:b] == benchmark.words[low + a - start : low + b - start]
            if found := _overlap(same, high - low):
                share = float(same[found[0] : found[1]].mean())
                out.append((first + row, item, int(a - at[row]) + found[0], found[1] - found[0], share))
    return out


def blocks(benchmark: DataFrame) -> Iterator[Index]:
    """The benchmark (item_id, text) in blocks of about BLOCK_WORDS words."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = size // (4 * BLOCK_WORDS) + 1
    for k in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).select("item_id", "text").toArrow()
        yield index(rows["item_id"].combine_chunks(), rows["text"].combine_chunks())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per overlap: doc_id, item_id, first_word, n_words and agreement.

    An overlap has 13 words or more (a shorter item: all of its words) of which at
    least 0.8 agree in place.  Of items with fewer than eight words all must agree, and
    one with fewer than four must be the whole document, as clean texts hold such words
    as well.  Null texts have no words.  An item can be found several times in a document.
    """
    item_type = dict(benchmark.dtypes)["item_id"]
    doc_type = dict(documents.dtypes)["doc_id"]

    def scan(block: Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = overlaps(batch.column("text"), block)
                row, item, start, size, share = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row, pa.int64())),
                        block.items.take(pa.array(item, pa.int64())),
                        pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(share, pa.float64()),
                    ],
                    ["doc_id", "item_id", "first_word", "n_words", "agreement"],
                )

        return documents.select("doc_id", "text").mapInArrow(
            run, f"doc_id {doc_type}, item_id {item_type}, first_word long, n_words long, agreement double"
        )

    found = None
    for block in blocks(benchmark):
        found = scan(block) if found is None else found.unionByName(scan(block))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; all columns stay."""

    def clean(rows: DataFrame, block: Index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[found[0] for found in overlaps(batch.column("text"), block)]] = False
                yield batch.filter(pa.array(keep))

        return rows.mapInArrow(run, rows.schema)

    for block in blocks(benchmark):
        documents = clean(documents, block)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every overlap between a document and a benchmark item."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
