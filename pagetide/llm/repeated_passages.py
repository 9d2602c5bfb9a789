"""Remove passages that occur more than once, judged on whole texts as bytes.

A byte goes if a string of ``length`` bytes covers it that starts anywhere else as
well.  Sorting all suffixes would find these; prefix doubling does so by ranking
positions by a short prefix and then, in rounds, by ever longer ones, where only
positions whose rank is shared go on.  To keep the tables far smaller than the
texts, windows travel in groups:

1. A window's anchor is the 32 bytes in it with the smallest hash.  Windows with an
   anchor found once in all texts leave at once.
2. The bytes that all windows of an anchor span together are ranked.  Where that
   rank is shared, all of these windows are repeated; one copy goes on for others.
3. The rest goes on in blocks of 16 neighbouring windows, ranked by the 185 bytes
   that these have in common, and then window by window, by the full length.

Each round counts ranks with partial sums first, and joins the shared ones back to
the positions.  Ranks are 64-bit hashes of the strings, so equal strings agree
without exchanging numbers between machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import anchors, staging, textscan

LENGTH = 200
BLOCK = 16
_SCAN_BYTES = 1 << 17
_EDGE = BLOCK - 1


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _anchored(rows: DataFrame, length: int) -> DataFrame:
    """All groups of windows: row, anchor, first and last window start, and the ranks of the anchor and of the whole span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for begin, _, data, bounds in textscan.blocks(batch.column("text"), _SCAN_BYTES):
                anchor, gram, first, last = anchors.windows(data, bounds, length)
                span = textscan.mix(textscan.SpanHasher(data)(first, last + length) + (anchor - first).astype(np.uint64))
                at = np.searchsorted(bounds, first, "right") - 1
                shift = bounds[at]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(ids[begin + at]),
                    **{k: pa.array((v - shift).astype(np.int32)) for k, v in (("anchor", anchor), ("first", first), ("last", last))},
                    "gram": _longs(gram),
                    "span": _longs(span),
                })

    return rows.select("row", "text").mapInArrow(run, "row long, anchor int, first int, last int, gram long, span long")


def _blocks(rows: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    """Blocks of BLOCK windows at fixed distances from their anchor: the rank of what these share, and the bytes on either side."""
    wanted = groups.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("groups"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            groups, owner = batch.column("groups").flatten(), np.repeat(np.arange(len(ids)), batch.column("groups").value_lengths().to_numpy())
            anchor, first, last = (groups.field(k).to_numpy().astype(np.int64) for k in ("anchor", "first", "last"))
            for begin, end, data, bounds in textscan.blocks(batch.column("text"), _SCAN_BYTES):
                low, high = np.searchsorted(owner, [begin, end])
                shift = bounds[owner[low:high] - begin]
                a, f, l = anchor[low:high], first[low:high], last[low:high]
                nearest, farthest = (a - l) // BLOCK, (a - f) // BLOCK
                count = farthest - nearest + 1
                of = np.repeat(np.arange(len(a)), count)
                step = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + nearest[of]
                core = a[of] - BLOCK * step  # the last window of the block starts where the shared bytes do
                hasher = textscan.SpanHasher(data)
                rank = hasher(core + shift[of], core + shift[of] + length - _EDGE)
                padded = np.concatenate([np.zeros(_EDGE, np.uint8), data, np.zeros(_EDGE, np.uint8)])
                reach = np.arange(_EDGE)
                left = padded[(core + shift[of])[:, None] + reach]
                right = padded[(core + shift[of] + length)[:, None] + reach]
                edges = np.ascontiguousarray(np.hstack([left, right]))
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(ids[owner[low:high][of]]),
                    "core": pa.array(core.astype(np.int32)),
                    "first": pa.array(np.maximum(f[of], core - _EDGE).astype(np.int32)),
                    "last": pa.array(np.minimum(l[of], core).astype(np.int32)),
                    "rank": _longs(rank),
                    "edges": pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(np.arange(0, 2 * _EDGE * len(of) + 1, 2 * _EDGE, dtype=np.int32)), pa.py_buffer(edges)]),
                })

    return rows.select("row", "text").join(wanted, "row").mapInArrow(
        run, "row long, core int, first int, last int, rank long, edges binary"
    )


def _windows(blocks: DataFrame) -> DataFrame:
    """The single windows of blocks, ranked by their whole length: the shared bytes and those on either side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, core, first, last, rank = (batch.column(k).to_numpy() for k in ("row", "core", "first", "last", "rank"))
            edges = np.frombuffer(b"".join(batch.column("edges").to_pylist()), np.uint8).reshape(-1, 2 * _EDGE)
            count = last - first + 1
            of = np.repeat(np.arange(len(row)), count)
            start = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of]
            skipped = start - (core[of] - _EDGE)  # edge bytes before the window
            total = rank.view(np.uint64)[of] + skipped.astype(np.uint64)
            for k in range(_EDGE):
                total = total * np.uint64(0x9E3779B97F4A7C15) + edges[of, skipped + k]
                total ^= total >> np.uint64(32)
            yield pa.RecordBatch.from_pydict({"row": pa.array(row[of]), "first": pa.array(start.astype(np.int32)), "rank": _longs(textscan.mix(total))})

    return blocks.mapInArrow(run, "row long, first int, rank long")


def _shared(table: DataFrame, rank: str) -> DataFrame:
    """The ranks that occur more than once."""
    return staging.written(table.groupBy(rank).agg(F.count("*").alias("n")).where("n > 1").select(rank), "ranks")


def repeated_windows(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of window starts whose strings occur elsewhere too, for rows of (row, text): (row, first, last).

    ``row`` must not differ between equal rows only; runs may overlap and repeat.
    """
    groups = _anchored(rows, length)
    groups = staging.written(groups.join(_shared(groups, "gram"), "gram", "left_semi"), "anchors")
    spans = staging.written(
        groups.groupBy("gram", "span").agg(F.count("*").alias("n"), F.min(F.struct("row", "anchor", "first", "last")).alias("one")), "spans"
    )
    whole = groups.join(spans.where("n > 1").select("gram", "span"), ["gram", "span"], "left_semi").select("row", "first", "last")
    rivals = spans.join(_shared(spans, "gram"), "gram", "left_semi").select("one.*")
    blocks = staging.written(_blocks(rows, rivals, length), "blocks")
    windows = staging.written(_windows(blocks.join(_shared(blocks, "rank"), "rank", "left_semi").select(blocks.columns)), "windows")
    single = windows.join(_shared(windows, "rank"), "rank", "left_semi")
    return whole.unionByName(single.select("row", "first", F.col("first").alias("last")))


def _covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and touching ranges."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    return starts[new], np.append(reach[:-1][new[1:]], reach[-1:])


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and ``kept``, the bytes that stay.

    Null texts count as empty; texts shorter than ``length`` stay whole.  A repeated
    row is a repetition like any other: both rows lose the text.  ``kept`` can begin or
    end inside a character, as ranges are found by bytes.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    # Equal rows share their runs, which count once.
    found = repeated_windows(rows, length).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans, sizes = [], [], [], []
            for text, runs in zip(batch.column("text").cast(pa.binary()), batch.column("runs")):
                data = text.as_py() or b""
                sizes.append(len(data))
                starts = ends = np.zeros(0, np.int64)
                if runs.is_valid:
                    starts, ends = _covered(runs.values.field("first").to_numpy(), runs.values.field("last").to_numpy() + length)
                at = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(at[::2], at[1::2])))
                removed.append(int((ends - starts).sum()))
                spans.append(len(starts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            })

    return rows.join(found, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document, with a digest of the rest."""
    done = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
