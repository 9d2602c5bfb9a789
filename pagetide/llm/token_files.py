"""Token ids in compact binary files that give fast access to single documents.

Short documents compress badly alone and slowly in bulk, so all documents share one
zstandard dictionary, trained on serialized ids, and each is compressed by itself.

A file holds, in ascending doc_id order, one frame per document, then the offset of
each frame's end (unsigned 64-bit), the number of frames (unsigned 64-bit), the
dictionary's SHA-256 and the eight bytes ``TOKENS01``.  Numbers are little-endian.
The dictionary lies beside the files under its hash.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetide import workspace
from pagetide.llm import staging, word_memory

MAGIC = b"TOKENS01"
END_ID = 0
#: Documents whose ids train the dictionary, and how many ids of each.
TRAIN_DOCUMENTS = 2000
TRAIN_IDS = 4000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: Characters of the texts that are encoded together.
CHUNK_CHARS = 3_000_000

# The tokenizer never joins a space that a word follows with the word before it, so texts can be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r" (?:(?=\s)|(?<=\s ))")


class WordTable:
    """The ids of words seen so far, in one array; ``make`` encodes new words."""

    #: Words and ids that are remembered, about 130 MB.
    MAX_WORDS, MAX_IDS = 600_000, 8_000_000

    def __init__(self, make: Callable[[list[str]], list[bytes]]):
        self._make = make
        self._keep([], np.zeros(0, "<u4"), np.zeros(0, np.int64))

    def _keep(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self._slots = dict(zip(words, range(len(words))))
        self._ids, self._ends = ids, np.concatenate([[0], np.cumsum(sizes)])

    def slots(self, words: list[str]) -> np.ndarray:
        """The slot of each of some distinct words, valid until the next call."""
        found = np.fromiter(map(self._slots.get, words, repeat(-1)), np.int64, len(words))
        if len(self._slots) + np.count_nonzero(found < 0) > self.MAX_WORDS or len(self._ids) > self.MAX_IDS:
            # Common words are among the current ones as well, so they stay.
            known = np.flatnonzero(found >= 0)
            self._keep([words[i] for i in known], *self.ids(found[known]))
            found[known] = np.arange(len(known))
        new = np.flatnonzero(found < 0)
        if len(new):
            names = [words[i] for i in new]
            made = self._make(names)
            found[new] = np.arange(len(self._slots), len(self._slots) + len(new))
            self._slots.update(zip(names, found[new].tolist()))
            sizes = np.fromiter(map(len, made), np.int64, len(made)) // 4
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(made), "<u4")])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        return found

    def ids(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in some slots, one after the other, and how many each has."""
        starts = self._ends[slots]
        sizes = self._ends[slots + 1] - starts
        places = np.repeat((starts - np.cumsum(sizes) + sizes).astype(np.int32), sizes)
        places += np.arange(len(places), dtype=np.int32)
        return self._ids[places], sizes


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once."""

    def __init__(self, model: str):
        self._tokenizer = Tokenizer.from_str(model)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for piece, i in vocabulary.items() if piece.startswith("\u0120")]] = True  # how a space is written
        self._table = WordTable(self._encode)

    def _pieces(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The texts cut into words that follow a space, without it, and where each text begins."""
        if any(s in text for text in texts for s in self._special):
            # A special token may hold a space.
            cut = [[text] if any(s in text for s in self._special) else _CUT.split(text) for text in texts]
        elif any(map(_WIDE.search, texts)):
            cut = [_CUT.split(text) if _WIDE.search(text) else text.split(" ") for text in texts]
        else:
            split = pc.split_pattern(pa.array(texts, pa.string()), " ")
            return split.values, split.offsets.to_numpy()
        return pa.array(chain.from_iterable(cut), pa.string()), np.concatenate([[0], np.cumsum(list(map(len, cut)))])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word; plain words are encoded many at a time and told apart by their spaces."""
        out = {}
        plain = [w for w in words if w and " " not in w and w == w.strip()]
        for k in range(0, len(plain), 50_000):
            some = plain[k : k + 50_000]
            ids = np.concatenate(self._ids([" " + " ".join(some[i : i + 500]) for i in range(0, len(some), 500)]))
            bounds = np.append(np.flatnonzero(self._opens[ids]), len(ids)) * 4
            data = ids.tobytes()
            out.update(zip(some, (data[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())), strict=True))
        other = [w for w in words if w not in out]
        for k in range(0, len(other), 5000):
            some = other[k : k + 5000]
            out.update(zip(some, (ids.tobytes() for ids in self._ids([w[1:] if w[:1] == " " else " " + w for w in some]))))
        return [out[w] for w in words]

    def _together(self, texts: list[str]) -> Iterator[bytes]:
        pieces, bounds = self._pieces(texts)
        distinct = pieces.dictionary_encode()
        # No space precedes a text's first word, which a space in front tells.  Only first words begin with one.
        first = [" " + word for word in pieces.take(pa.array(bounds[:-1])).to_pylist()]
        words = dict.fromkeys(chain(distinct.dictionary.to_numpy(zero_copy_only=False), first))
        slots = self._table.slots(list(words))
        words.update(zip(words, range(len(words))))
        places = distinct.indices.to_numpy().astype(np.int64)
        places[bounds[:-1]] = [words[word] for word in first]
        del pieces, distinct, words
        ids, sizes = self._table.ids(slots[places])
        data, ends = ids.tobytes(), 4 * np.concatenate([[0], np.cumsum(sizes)])[bounds]
        return (data[a:b] for a, b in pairwise(ends.tolist()))

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        for run in word_memory.chunks(texts, CHUNK_CHARS):
            yield from self._together(run)


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


def read_model(path: str | None = None) -> str:
    """A tokenizer file; by default the 50,257 byte-level pieces in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def train_dictionary(documents: DataFrame, model: str) -> bytes:
    """Train on the first ids of a bounded number of documents, those with the smallest hashed ids; may be empty."""
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS)
    texts = documents.join(F.broadcast(chosen), "doc_id").select(F.substring("text", 1, 4 * TRAIN_IDS).alias("text"))
    ids = _encoder(model)(sorted({t or "" for t in texts.limit(4 * TRAIN_DOCUMENTS).toArrow()["text"].to_pylist()}))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x[: 4 * TRAIN_IDS] for x in ids if x]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)  # else every document would prepare it again
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)


def write(documents: DataFrame, folder: str, model: str, dictionary: bytes) -> DataFrame:
    """Encode all texts and write them below ``folder``, in ascending doc_id order over all files.

    Each document ends with id 0.  Rows of one doc_id go by their text's hash; those
    without an id come first.  Returns what was written: doc_id, file, place in the
    file, and ``before``, the number of ids that precede the document in all files.
    """
    folder = staging.qualified(documents.sparkSession, folder)
    digest = hashlib.sha256(dictionary).digest()
    store, root = fs.FileSystem.from_uri(_uri(folder))
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that is repeated writes a file of its own; only the one whose rows arrive is ever read.
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        store, root = fs.FileSystem.from_uri(_uri(folder))
        compressor = _compressor(dictionary)
        ends, total = [np.zeros(1, np.uint64)], 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                frames, sizes = [], []
                for ids in _encoder(model)(batch.column("text").to_pylist()):
                    frames.append(compressor.compress(ids + END_ID.to_bytes(4, "little")))
                    sizes.append(len(ids) // 4 + 1)
                out.write(b"".join(frames))
                first = sum(map(len, ends)) - 1
                ends.append(ends[-1][-1] + np.cumsum([len(f) for f in frames], dtype=np.uint64))
                before = total + np.cumsum([0, *sizes], dtype=np.int64)
                total = int(before[-1])
                n = batch.num_rows
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"),
                    "part": pa.array(np.full(n, part, np.int32)),
                    "file": pa.array([name] * n, pa.string()),
                    "place": pa.array(np.arange(first, first + n, dtype=np.int64)),
                    "before": pa.array(before[:-1]),
                    "n_tokens": pa.array(np.diff(before)),
                })
            offsets = np.concatenate(ends)[1:].astype("<u8")
            out.write(offsets.tobytes() + len(offsets).to_bytes(8, "little") + digest + MAGIC)

    ordered = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    rows = ordered.select("doc_id", "text").mapInArrow(
        run, "doc_id long, part int, file string, place long, before long, n_tokens long"
    )
    rows = staging.written(rows, "token-index")
    # One row per file, so this window is over a short list.
    files = rows.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    files = files.withColumn("earlier", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return rows.join(files.select("file", "earlier"), "file").select("doc_id", "file", "place", (F.col("before") + F.col("earlier")).alias("before"))


def _uri(folder: str) -> str:
    """A folder as Arrow's file systems name it; without a scheme it is local."""
    return folder if "://" in folder else "file://" + os.path.abspath(folder.removeprefix("file:"))


class TokenFile:
    """One file, open for reading any of its documents."""

    def __init__(self, folder: str, name: str):
        self._store, root = fs.FileSystem.from_uri(_uri(folder))
        self._file = self._store.open_input_file(f"{root}/{name}")
        size = self._file.size()
        count, digest, magic = (lambda tail: (int.from_bytes(tail[:8], "little"), tail[8:40], tail[40:]))(self._file.read_at(48, size - 48))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a complete token file")
        self._offsets = np.concatenate([np.zeros(1, "<u8"), np.frombuffer(self._file.read_at(8 * count, size - 48 - 8 * count), "<u8")]).astype(np.int64)
        with self._store.open_input_stream(f"{root}/{digest.hex()}.dictionary") as stored:
            dictionary = stored.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {name} was changed")
        self._decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """The ids of one document, its end id included; reads nothing else."""
        start, end = self._offsets[place : place + 2].tolist()
        return np.frombuffer(self._decompressor.decompress(self._file.read_at(end - start, start)), "<u4")


def read(spark: SparkSession, folder: str, files: list[str]) -> DataFrame:
    """All documents of some files, read in as many tasks: file, place, n_tokens and the CRC-32 of the ids' bytes."""
    folder = staging.qualified(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column("id").to_pylist():
                opened = TokenFile(folder, files[k])
                for first in range(0, len(opened), 4096):
                    places = range(first, min(first + 4096, len(opened)))
                    found = [(len(ids), zlib.crc32(ids)) for ids in map(opened.__getitem__, places)]
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([files[k]] * len(places), pa.string()),
                        "place": pa.array(places, pa.int64()),
                        "n_tokens": pa.array([n for n, _ in found], pa.int64()),
                        "ids_crc32": pa.array([c for _, c in found], pa.int64()),
                    })

    return spark.range(0, len(files), 1, max(len(files), 1)).mapInArrow(
        run, "file string, place long, n_tokens long, ids_crc32 long"
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to files and describe what is read back from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model, target = read_model(), workspace.new_folder(spark, "tokens")
    index = write(documents, target, model, train_dictionary(documents, model))
    files = sorted(r.file for r in index.select("file").distinct().collect())
    # Spark can't tell how many documents a file holds and would broadcast them all.
    return index.join(read(spark, target, files).hint("merge"), ["file", "place"]).select("doc_id", F.col("before").alias("start"), "n_tokens", "ids_crc32")
