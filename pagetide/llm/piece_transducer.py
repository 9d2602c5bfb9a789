"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer reads characters and writes pieces.  Its parts are the normaliser
(a space put in front, spaces as a visible mark), the vocabulary, and a byte
fallback for characters that no piece holds.  Its states are the piece written
last: an arc that writes a piece after another costs nothing if merging the two
pieces' characters yields just these two again, and is missing otherwise.  Exactly
one path of finite cost then leads to each place of an input, and it is the
sequence that merging by rank arrives at.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagetide.llm import word_memory

SPACE = "▁"
#: Arcs that a task keeps, which bounds its memory.
MAX_ARCS = 300_000
#: Documents handled at a time.
BATCH_ROWS = 1000


class Transducer:
    """Compiled from a merge-type model whose normaliser leaves characters as they are."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        special = [library.is_control(i) or library.is_unknown(i) for i in range(n)]
        self.rank, self.ids, self.bytes = {}, {}, [b""] * n
        fallback = {}
        for i in range(n):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                fallback[self.bytes[i][0]] = i
            elif not special[i]:
                self.rank[piece], self.ids[piece] = -library.get_score(i), i
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        self.fallback = [fallback[b] for b in range(256)]
        self._tails = {piece[k:] for piece in self.ids for k in range(len(piece))}
        # An input falls apart before a run of spaces and around line breaks, unless a piece holds such a place.
        inner = re.compile(rf"[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)
        if any(inner.search(piece) for piece in self.ids):
            raise ValueError("the model has pieces that run on after a space or a line break")
        self.segments = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+").findall
        self._arcs: dict[tuple[str, str], bool] = {}
        self._remembered = word_memory.WordMemory(self.paths)

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours, the best rank first and then the leftmost, until no piece results."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            best, at = inf, 0
            for i in range(len(parts) - 1):
                found = rank.get(parts[i] + parts[i + 1], inf)
                if found < best:
                    best, at = found, i
            if best == inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def arc(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may be written after ``before``; compiled when first needed."""
        known = self._arcs.get((before, piece))
        if known is None:
            # Nothing merges with what no piece holds, so such a place is like the start.
            before_it = [before] if before in self.ids else []
            if len(self._arcs) >= MAX_ARCS:
                self._arcs.clear()
            known = self._arcs[before, piece] = self._merged("".join([*before_it, piece])) == [*before_it, piece]
        return known

    def paths(self, words: list[str]) -> list[bytes]:
        """The ids along the only path of finite cost for each word, as 32-bit integers.

        A word takes over the path so far where it begins like the word before it, so sorted words go fastest.
        """
        ids, arcs, tails = self.ids, self._arcs, self._tails
        previous, last, out = "", [""], []
        for word in words:
            common = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                common += 1
            del last[common + 1 :]
            for end in range(common + 1, len(word) + 1):
                start, found = end - 1, word[end - 1]
                piece = found
                while piece in tails:
                    if piece in ids:
                        open_arc = arcs.get((last[start], piece))
                        if open_arc is None:
                            open_arc = self.arc(last[start], piece)
                        if open_arc:
                            found = piece
                            break
                    start -= 1
                    if start < 0:
                        break
                    piece = word[start:end]
                last.append(found)
            previous = word
            path: list[int] = []
            end = len(word)
            while end:
                piece = last[end]
                end -= len(piece)
                if piece in ids:
                    path.append(ids[piece])
                else:
                    path += [self.fallback[b] for b in reversed(piece.encode())]
            path.reverse()
            out.append(array("i", path).tobytes())
        return out

    def split(self, text: str) -> list[str]:
        """A normalised text in parts that no piece reaches across."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if "\0" in text:
            return self.segments(text)
        return text.replace(SPACE, "\0" + SPACE).replace(SPACE + "\0", SPACE).replace("\n", "\0\n\0").split("\0")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text; null and empty texts have none."""
        return [np.frombuffer(ids, np.int32) for run in word_memory.chunks(texts) for ids in self._remembered(list(map(self.split, run)))]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded; only its spaces' visible marks, if it held any, come back as spaces."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    return Transducer(model)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the 32,000 merge pieces in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


Makers = dict[str, tuple[T.DataType, Callable[[pa.RecordBatch], pa.Array]]]


def _with_columns(table: DataFrame, makers: Makers) -> DataFrame:
    """Add columns, each computed from a batch with those before it; columns of the same names are replaced."""
    schema = T.StructType([f for f in table.schema.fields if f.name not in makers] + [T.StructField(k, kind) for k, (kind, _) in makers.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                for name, (_, make) in makers.items():
                    column = make(part)
                    kept = part.drop_columns([name]) if name in part.schema.names else part
                    part = kept.append_column(name, column)
                yield part

    return table.mapInArrow(run, schema)


def _ids(model: bytes, text: str) -> Callable[[pa.RecordBatch], pa.Array]:
    def make(batch: pa.RecordBatch) -> pa.Array:
        found = compiled(model).encode(batch.column(text).to_pylist())
        bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *found]))

    return make


def _texts(model: bytes, ids: str) -> Callable[[pa.RecordBatch], pa.Array]:
    def make(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([compiled(model).decode(x.values.to_numpy()) if x.is_valid else "" for x in batch.column(ids)], pa.string())

    return make


def encode(documents: DataFrame, model: bytes, text: str = "text", out: str = "ids") -> DataFrame:
    """Add the piece ids of each whole text; null and empty texts get an empty list."""
    return _with_columns(documents, {out: (T.ArrayType(T.IntegerType()), _ids(model, text))})


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text that each list of ids stands for; a null list gives an empty text."""
    return _with_columns(encoded, {out: (T.StringType(), _texts(model, ids))})


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, their number, and the text decoded from them, in one pass."""
    model = read_model()
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = {"ids": (T.ArrayType(T.IntegerType()), _ids(model, "text")), "text": (T.StringType(), _texts(model, "ids"))}
    return _with_columns(documents, both).selectExpr("doc_id", "cast(size(ids) as long) as n_tokens", "ids", "text as decoded")
