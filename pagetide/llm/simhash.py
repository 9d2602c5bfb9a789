"""SimHash fingerprints of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SEED = 42
BITS = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK = 1 << 14


def fingerprint(text: str | None, size: int = 3) -> int:
    """The 64-bit SimHash of a text over its shingles of ``size`` words, repeats included.

    Letters A-Z are lowered, words are runs without ASCII white space and are joined by
    single spaces.  A text of fewer words is one shingle; one without words, or null, gives 0.
    A bit is set if more than half of the shingles' XXH64 hashes have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), _BLOCK):
        spans = zip(starts[first : first + _BLOCK], ends[first : first + _BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, size: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Put each document's fingerprint, as a signed long, in the place of its text; other columns stay."""
    schema = T.StructType([f for f in documents.schema.fields if f.name not in (text, out)] + [T.StructField(out, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), size) for t in batch.column(text)), np.uint64, batch.num_rows)
            kept = batch.drop_columns([c for c in (text, out) if c in batch.schema.names])
            yield kept.append_column(out, pa.array(values.view(np.int64)))

    return documents.mapInArrow(run, schema)
