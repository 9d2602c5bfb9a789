"""Fill-in-the-middle training texts: a document's middle moves to the end, behind marks.

A text is cut twice, always between two units.  Units are words (runs of ASCII letters, and
every other character alone) or characters.  Cuts are needed in bytes, to slice UTF-8, and in
code points, to report them.  :class:`SparseIndex` converts between the two and records
multibyte characters only: in ASCII stretches both differ by a constant.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: Percentages: texts left as they are, and rearranged texts that begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

ADDED = [
    T.StructField("n_units", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("infilling", T.StringType()),
]
_BLOCK = 1 << 16


class SparseIndex:
    """Places of a UTF-8 text's multibyte characters, to convert between code points and bytes."""

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        first = data[self._bytes]
        # Bytes beyond one per character, summed over the multibyte characters before each place.
        self._excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self._chars = self._bytes - self._excess[:-1]

    def to_bytes(self, chars: int) -> int:
        return int(chars + self._excess[np.searchsorted(self._chars, chars)])

    def to_chars(self, offset: int) -> int:
        return int(offset - self._excess[np.searchsorted(self._bytes, offset)])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes at which a run of ASCII letters or any other character begins."""
    lower = data | 0x20
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def _place(starts: np.ndarray, k: int) -> int:
    """The place of the k-th mark, or the end if there are only k; long texts are searched in blocks."""
    for begin in range(0, len(starts), _BLOCK):
        block = starts[begin : begin + _BLOCK]
        here = np.count_nonzero(block)
        if k < here:
            return begin + int(np.flatnonzero(block)[k])
        k -= here
    return len(starts)


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four evenly spread numbers below 2**32 that depend on nothing but the seed and the id."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])


def rearrange_text(
    data: bytes, draws: tuple[int, ...], plain: int = PLAIN_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT, words: bool = True
) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, code points of prefix and middle (null if plain) and the new text of one UTF-8 text."""
    view = np.frombuffer(data, np.uint8)
    index = SparseIndex(view)
    starts = _word_starts(view) if words else None
    n = int(np.count_nonzero(starts)) if words else index.to_chars(len(data))
    marked = any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE))
    if not data or marked or draws[2] % 100 >= 100 - plain:
        return n, PLAIN, None, None, data
    cuts = sorted(draw % (n + 1) for draw in draws[:2])
    a, b = (_place(starts, cut) if words else index.to_bytes(cut) for cut in cuts)
    to_a, to_b = index.to_chars(a), index.to_chars(b)
    prefix, middle, suffix = PREFIX.encode() + data[:a], MIDDLE.encode() + data[a:b], SUFFIX.encode() + data[b:]
    if draws[3] % 100 < suffix_first:
        return n, SUFFIX_FIRST, to_a, to_b - to_a, suffix + prefix + middle
    return n, PREFIX_FIRST, to_a, to_b - to_a, prefix + suffix + middle


def rearrange(
    documents: DataFrame,
    seed: int = 1,
    plain: int = PLAIN_PERCENT,
    suffix_first: int = SUFFIX_FIRST_PERCENT,
    words: bool = True,
) -> DataFrame:
    """Add to every document its ``infilling`` text, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain`` is the
    text itself, for ``plain`` percent of the documents, empty texts, and texts that hold a mark
    and could not be taken apart again.  A null text counts as empty.  Cuts depend on the doc_id
    alone, so equal rows are cut alike; rows without an id share one draw.  Other columns stay,
    except those named like an added one.
    """
    names = {f.name for f in ADDED}
    kept = [f for f in documents.schema.fields if f.name.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text").cast(pa.binary()), batch.column("doc_id").to_pylist()
            rows = [
                rearrange_text(text.as_py() or b"", _draws(seed, doc_id), plain, suffix_first, words)
                for text, doc_id in zip(texts, ids)
            ]
            n, form, prefix, middle, out = zip(*rows) if rows else ((),) * 5
            batch = batch.select([f.name for f in kept])
            for field, values in zip(ADDED, (n, form, prefix, middle)):
                kind = pa.string() if field.name == "form" else pa.int64()
                batch = batch.append_column(field.name, pa.array(values, kind))
            yield batch.append_column("infilling", pa.array(out, pa.binary()).cast(pa.string()))

    return documents.mapInArrow(run, T.StructType(kept + ADDED))


def restored(text: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""

    def part(mark: str, following: str | None = None) -> Column:
        return F.substring_index(F.substring_index(text, following, 1) if following else text, mark, -1)

    return (
        F.when(form == PREFIX_FIRST, F.concat(part(PREFIX, SUFFIX), part(MIDDLE), part(SUFFIX, MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(part(PREFIX, MIDDLE), part(MIDDLE), part(SUFFIX, PREFIX)))
        .otherwise(text)
    )


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts, with hashes of its rearranged text and of the text rebuilt from that."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return rearrange(documents).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("infilling", 256).alias("output_sha256"),
        F.sha2(restored(F.col("infilling"), F.col("form")), 256).alias("restored_sha256"),
    )
