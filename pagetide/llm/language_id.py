"""Language of texts by Bloom filters over character trigrams, one filter per language, read together.

Each row of the filter table holds one bit per language.  The rows that a trigram hashes to,
joined by AND, name all languages whose filter contains it.  A text's trigrams are looked up,
the bits counted per language, and each count corrected for the false positives that a
filter as full as that language's gives.  The language with the highest corrected count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.operators.merge import rank_within

UNKNOWN = "und"
#: Documents per language that the filters are learned from.
MAX_DOCUMENTS = 5000
#: Trigrams per language, the most frequent ones.
MAX_TRIGRAMS = 50_000
#: A language's filter takes a trigram if it is at least this share as frequent there as where it is most frequent.
LEAST_SHARE = 0.25
HASHES = 3

_PIECE = 1 << 16
#: Trigrams that a task holds before it counts them.
_WAITING = 4_000_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """All trigrams around a letter, as numbers; everything but letters counts as the same gap.

    Three code points of 21 bits make one number.  Long texts come in pieces.
    """
    padded = f" {text.lower()} "
    for start in range(0, len(padded) - 2, _PIECE):
        codes = np.frombuffer(padded[start : start + _PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
        middle = codes[1:-1]
        found = ((codes[:-2] << np.uint64(42)) | (middle << np.uint64(21)) | codes[2:])[middle != 0]
        if len(found):
            yield found


def _rows(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The table row of each key under each hash function."""
    mixed = keys ^ (keys >> np.uint64(29))
    return [(mixed * factor) >> np.uint64(64 - bits) for factor in _FACTORS[:HASHES]]


@dataclass(frozen=True)
class LanguageFilters:
    """``table`` has one row per hash value and one bit per language, packed into bytes."""

    languages: list[str]
    table: np.ndarray
    false_rates: np.ndarray

    def counts(self, text: str) -> tuple[int, np.ndarray]:
        """Number of trigrams, and for each language how many of them it contains, corrected."""
        total, hits = 0, np.zeros(len(self.languages))
        bits = len(self.table).bit_length() - 1
        for keys in trigrams(text):
            masks = np.bitwise_and.reduce([self.table[rows] for rows in _rows(keys, bits)])
            hits += np.unpackbits(masks, axis=1, count=len(self.languages), bitorder="little").sum(axis=0)
            total += len(keys)
        return total, np.clip((hits - total * self.false_rates) / (1 - self.false_rates), 0, total)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all languages' counts.

        Ties, also of texts that no filter knows, go to the language listed first.
        """
        total, counts = self.counts(text or "") if self.languages else (0, np.zeros(0))
        if not total:
            return UNKNOWN, 0.0
        best = int(counts.argmax())
        return self.languages[best], float(counts[best] / max(counts.sum(), 1.0))


def build(sets: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters from each language's trigrams; the table has about 16 rows per trigram of the largest set."""
    bits = max(10, (16 * max(map(len, sets.values()), default=1)).bit_length())
    table = np.zeros((1 << bits, -(-max(len(sets), 1) // 8)), np.uint8)
    full = np.zeros(len(sets))
    for i, keys in enumerate(sets.values()):
        rows = np.unique(np.concatenate(_rows(keys, bits)))
        table[rows, i // 8] |= np.uint8(1 << i % 8)
        full[i] = len(rows) / len(table)
    return LanguageFilters(list(sets), table, full**HASHES)


def trigram_counts(texts: DataFrame) -> DataFrame:
    """(lang, trigram, n) over the rows of (lang, text)."""

    def counted(lang: str, keys: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(keys), return_counts=True)
        names = pa.array([lang] * len(found), pa.string())
        return pa.RecordBatch.from_arrays([names, pa.array(found.view(np.int64)), pa.array(n)], ["lang", "trigram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for keys in trigrams(text or ""):
                    waiting.setdefault(lang, []).append(keys)
                    size += len(keys)
                    if size > _WAITING:
                        yield from (counted(*item) for item in waiting.items())
                        waiting, size = {}, 0
        yield from (counted(*item) for item in waiting.items())

    return texts.select("lang", "text").mapInArrow(run, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))


def fit(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, max_trigrams: int = MAX_TRIGRAMS) -> LanguageFilters:
    """Learn from ``text`` and ``lang``, from at most ``max_documents`` doc_ids of each language.

    Those with the smallest hashes are taken, however the table is partitioned.  Rows without a
    language or an id teach nothing.  Languages are listed by how much text they were learned from.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    chosen = rank_within(known.select("doc_id", "lang").distinct(), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], max_documents)
    # At most max_documents narrow rows for each language.
    texts = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    counts = trigram_counts(texts)
    total, highest = F.sum("n").over(Window.partitionBy("lang")), F.max("rate").over(Window.partitionBy("trigram"))
    rated = counts.withColumn("total", total).withColumn("rate", F.col("n") / F.col("total")).withColumn("highest", highest)
    own = rated.where(F.col("rate") >= LEAST_SHARE * F.col("highest"))
    kept = rank_within(own, ["lang"], [F.desc("n"), F.col("trigram")], max_trigrams).select("lang", "total", "trigram").toPandas()
    order = sorted(kept.groupby("lang")["total"].first().items(), key=lambda item: (-item[1], item[0]))
    return build({lang: kept["trigram"][kept["lang"] == lang].to_numpy(np.int64).view(np.uint64) for lang, _ in order})


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document, judged by its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no
    language was learned.  Other columns and repeated rows stay; columns named like an added one go.
    """
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]
    kept = [f for f in documents.schema.fields if f.name.lower() not in ("lang_pred", "lang_score")]
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
            batch = batch.select([f.name for f in kept])
            batch = batch.append_column("lang_pred", pa.array([lang for lang, _ in found], pa.string()))
            yield batch.append_column("lang_score", pa.array([score for _, score in found], pa.float64()))

    return documents.mapInArrow(run, T.StructType(kept + added))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, set apart for measuring: CRC-32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    filters = fit(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents.select("doc_id", "text"), filters).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
