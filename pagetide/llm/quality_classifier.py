"""Quality scores from compression: a text resembles the class whose dictionary compresses it best.

Two zstandard dictionaries are trained, one on good and one on bad texts.
Each text is compressed whole with either; the difference of the compressed
sizes, divided by their sum, tells which class it resembles.  A logistic
curve fitted on other labelled texts turns that difference, together with how
far the text shrinks at all, into a probability of being good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.llm import labelled

THRESHOLD = 0.3
DICTIONARY_BYTES = 1 << 15
LEVEL = 3
#: Characters of all texts that the fit uses, which bounds the driver's memory.
MAX_FIT_CHARS = 64_000_000


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good; null counts as an empty text."""
        x = (features(self.good, self.bad, texts) - self.centre) / self.scale
        return _logistic(_expand(x) @ self.weights)


def features(good: bytes, bad: bytes, texts: list[str | None]) -> np.ndarray:
    """Per text: the normalised size difference, and the log ratio of either compressed size to the plain size."""
    packers = [
        zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
            write_content_size=False, write_dict_id=False, write_checksum=False,
        )
        for d in (good, bad)
    ]
    sizes = np.empty((len(texts), 3))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        sizes[i] = len(packers[0].compress(raw)), len(packers[1].compress(raw)), len(raw) + 1
    a, b, plain = sizes.T
    return np.column_stack([(b - a) / (a + b), np.log(a / plain), np.log(b / plain)])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _expand(x: np.ndarray) -> np.ndarray:
    """Intercept, the values, and the size difference times the compression ratio, each within sane bounds."""
    x = np.clip(x, -6, 6)
    return np.column_stack([np.ones(len(x)), x, np.clip(x[:, 0] * x[:, 1], -9, 9)])


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    x = _expand(x)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ weights)
        slope = x.T @ (p - y) + 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return weights


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or with too little text to train one, the texts themselves.

    A line counts once, so that copies and common passages don't fill the dictionary.
    """
    seen: set[str] = set()
    raw = ["\n".join(line for line in t.split("\n") if not (line in seen or seen.add(line))).encode() for t in texts]
    raw = [t for t in raw if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, raw).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(raw)[-DICTIONARY_BYTES:]


def fit_texts(texts: list[str], labels: list[int]) -> CompressionModel:
    """Fit on texts labelled 1 (good) or 0: every other text of a class trains its dictionary, the rest the curve.

    Without texts of both classes the share of good ones is the score of every text.
    """
    y = np.array(labels, float)
    turn = np.zeros(len(y), int)
    for value in (0, 1):
        turn[y == value] = np.arange((y == value).sum()) % 2
    rest = turn == 1
    if len(set(y[rest])) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        weights = np.array([np.log(share / (1 - share)), 0, 0, 0, 0])
        return CompressionModel(b"", b"", np.zeros(3), np.ones(3), weights)
    good, bad = (_dictionary([t for t, v, r in zip(texts, y, rest) if v == value and not r]) for value in (1, 0))
    x = features(good, bad, [t for t, r in zip(texts, rest) if r])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    return CompressionModel(good, bad, centre, scale, _calibrate((x - centre) / scale, y[rest]))


def fit(
    documents: DataFrame, labels: DataFrame, max_rows: int = labelled.MAX_ROWS, max_chars: int = MAX_FIT_CHARS
) -> CompressionModel:
    """Fit on documents marked by ``labels.quality``, held-out ids excluded.

    At most ``max_rows`` of them and ``max_chars`` characters together, whatever their single
    lengths: texts are taken in the order of their hashes until the next one would exceed that.
    """
    known = labelled.sample(documents, labels, "quality", max_rows).withColumn("turn", F.xxhash64("text"))
    sizes = known.select("turn", F.coalesce(F.length("text"), F.lit(0)).alias("size")).toPandas().sort_values("turn", kind="stable")
    beyond = sizes["turn"][sizes["size"].cumsum() > max_chars]
    rows = known.where(F.col("turn") < int(beyond.iloc[0]) if len(beyond) else F.lit(True)).toArrow().to_pydict()
    pairs = sorted(zip((t or "" for t in rows["text"]), rows["label"]))
    return fit_texts([t for t, _ in pairs], [v for _, v in pairs])


def score(documents: DataFrame, model: CompressionModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add a ``score`` from 0 to 1 to every document; all other columns and repeated rows stay as they are."""
    schema = T.StructType([f for f in documents.schema.fields if f.name != out] + [T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.drop_columns([out]) if out in batch.schema.names else batch
            yield kept.append_column(out, pa.array(model.score(batch.column(text).to_pylist()), pa.float64()))

    return documents.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, the verdict at 0.3, and whether its label was kept from the fit."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents, model).select(
        "doc_id",
        labelled.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
