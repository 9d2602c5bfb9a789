"""Lexical search: the best documents for each query by a term-weight score, with sequential reads only.

Documents are indexed once: how often each holds the queries' terms, and its length.  The index is
cut into segments of bounded size.  In a segment every term has a list of documents, highest
contribution first, and each query reads its lists from the top, a block at a time, without ever
looking a document up (the "no random access" algorithm).  What was read of a document is the
lower bound of its score; what the lists it wasn't found in can still give is added for the upper
bound.  Documents whose upper bound falls below the k-th highest lower bound are out.  Reading goes
on until nothing else can enter, and the bounds of all that remain have met, so scores are exact and
ties are seen.  The segments' best documents are then ranked together.

A segment is some documents, never one term, so a frequent term is spread over all segments.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import staging
from pagetide.operators.merge import rank_within

TOP = 10
#: Postings of one segment, about 100 MB with what the search needs beside them.
SEGMENT_POSTINGS = 2_000_000
#: Distinct terms of the queries that are searched together; more queries go in several blocks.
BLOCK_TERMS = 500_000
FIRST_READ = 256

_INDEX = "doc_id long, n_terms long, terms array<int>, counts array<int>"
# ASCII letters become small, other ASCII characters but digits become spaces; UTF-8 bytes above ASCII stay.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_PIECE = 1 << 24


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters.  Long texts come in pieces."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def query_terms(queries: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Blocks of (item_id, distinct terms), read one after the other."""
    block: list[tuple[int | None, list[bytes]]] = []
    size = 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        found = sorted(set().union(*terms(row.text)))
        if size + len(found) > BLOCK_TERMS and block:
            yield block
            block, size = [], 0
        block.append((row.item_id, found))
        size += len(found)
    yield block


def index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): each document's length, and how often it holds each term of a vocabulary."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text").to_pylist():
                n, held = 0, Counter()
                for words in terms(text):
                    n += len(words)
                    held.update(map(number, words))
                held.pop(None, None)
                lengths.append(n)
                found.append(held)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_terms": pa.array(lengths, pa.int64()),
                "terms": pa.array([list(c) for c in found], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in found], pa.list_(pa.int32())),
            })

    return documents.select("doc_id", "text").mapInArrow(run, _INDEX)


class Segment:
    """Some documents' postings, sorted by term and falling contribution."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, documents: int, total_terms: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.doc_ids = table["doc_id"].to_pylist()
        self._id_order = np.empty(len(self.doc_ids), np.int64)
        self._id_order[pc.sort_indices(table["doc_id"], null_placement="at_end").to_numpy()] = np.arange(len(self.doc_ids))
        held = table["terms"].combine_chunks()
        term, count = held.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(held), dtype=np.int32), held.value_lengths().to_numpy())
        length = [10 + 90 * n * documents // total_terms for n in table["n_terms"].to_pylist()]
        gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * np.array(length, np.int64)[doc]))
        order = np.lexsort((-gain, term))
        self._docs, self._gains = doc[order], gain[order]
        self._starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def best(self, query: np.ndarray, top: int = TOP, first_read: int = FIRST_READ) -> list[tuple[int, int]]:
        """(document, score) of the ``top`` highest scores above 0, equal ones by ascending id, nulls last."""
        begin, end = self._starts[query], self._starts[query + 1]
        place, size = begin.copy(), first_read
        low = np.zeros(len(self.doc_ids), np.int64)
        while True:
            for i in np.flatnonzero(place < end):
                block = slice(place[i], min(place[i] + size, end[i]))
                low[self._docs[block]] += self._gains[block]
                place[i] = block.stop
            size *= 4
            # No list can still give more than what comes next in it, and nothing more to a document found in it.
            ahead = [int(self._gains[p]) if p < e else 0 for p, e in zip(place, end)]
            gap = np.full(len(low), sum(ahead), np.int64)
            for i in np.flatnonzero(ahead):
                gap[self._docs[begin[i] : place[i]]] -= ahead[i]
            least = np.partition(low, -top)[-top] if len(low) > top else 0
            alive = np.flatnonzero(low + gap >= max(least, 1))
            if not gap[alive].any():
                break
        order = np.lexsort((self._id_order[alive], -low[alive]))[:top]
        return [(int(d), int(low[d])) for d in alive[order]]


def search(
    documents: DataFrame,
    queries: DataFrame,
    top: int = TOP,
    segment_postings: int = SEGMENT_POSTINGS,
    first_read: int = FIRST_READ,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores above 0 for each query.

    Each list is first read ``first_read`` documents deep, then further as needed.

    Equal scores go by ascending doc_id; a document without an id comes after those with one.
    Repeated documents are ranked each by itself; equal queries are one.  Queries that share an
    item_id but not the text each have a ranking under that id.  Null and empty texts have no
    terms: as queries they find nothing, as documents they don't count.
    """
    found = [_search_block(documents, block, top, segment_postings, first_read) for block in query_terms(queries)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search_block(
    documents: DataFrame, block: list[tuple[int | None, list[bytes]]], top: int, segment_postings: int, first_read: int
) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(found for _, found in block))))}
    held = staging.written(index(documents, vocabulary), "term-index")
    size = held.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    n_documents, total = size[0], max(size[1] or 0, 1)
    # One row per term of the queries.
    holders = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64
    )
    wanted = [(item, np.array([vocabulary[t] for t in found], np.int64)) for item, found in block]
    shared = documents.sparkSession.sparkContext.broadcast((weights, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        for some in _segments(batches, segment_postings):
            segment = Segment(some, weights, n_documents, total)
            rows = [
                (k, item, segment.doc_ids[doc], score)
                for k, (item, query) in enumerate(wanted)
                for doc, score in segment.best(query, top, first_read)
            ]
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in columns], ["query", "item_id", "doc_id", "score"])

    best = held.where("n_terms > 0").mapInArrow(run, "query long, item_id long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    return rank_within(best, ["query"], order, top).select("item_id", "rank", "doc_id", "score")


def _segments(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[list[pa.RecordBatch]]:
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += len(batch.column("terms").flatten()) + batch.num_rows
        if size >= postings:
            yield some
            some, size = [], 0
    if some:
        yield some


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    )
