"""Keep or reject documents by counts over their text: two fixed rules, then boosted trees.

Fixed rules reject texts of under ten words and texts in which over a fifth of
the words lie in repeated passages.  The rest is judged by gradient-boosted
trees over shares of those and further counts.  More symbols, duplicate lines
or repeated words can never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagetide.llm import boosting, labelled, statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_AT = 0.3

#: How the score may move as a feature grows: -1 only down, 0 either way.
SIGNS = {
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "log_words": 0,
    "word_length": 0,
    "upper_case": 0,
    "digits": 0,
    "marks_per_word": 0,
    "words_per_line": 0,
    "distinct_words": 0,
    "short_words": 0,
}


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The model's features, one row per text, in the order of SIGNS."""
    n = {k: v.astype(float) for k, v in counts.items()}
    words, lines, chars = (np.maximum(n[k], 1) for k in ("n_words", "n_lines", "word_chars"))
    features = {
        "symbols_per_word": n["n_symbols"] / words,
        "duplicate_lines": n["n_dup_lines"] / lines,
        "repeated_words": n["n_repeat_words"] / words,
        "log_words": np.log1p(n["n_words"]),
        "word_length": n["word_chars"] / words,
        "upper_case": n["n_upper"] / chars,
        "digits": n["n_digits"] / chars,
        "marks_per_word": n["n_marks"] / words,
        "words_per_line": np.log1p(words / lines),
        "distinct_words": n["n_distinct_words"] / words,
        "short_words": n["n_short_words"] / words,
    }
    return np.column_stack([features[name] for name in SIGNS])


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 4 * labelled.MAX_ROWS) -> boosting.Trees:
    """Fit the trees on at most ``max_rows`` documents marked by ``labels.quality``; only features reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = shares(statistics.describe(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch.column("label")], [*SIGNS, "label"])

    known = labelled.sample(documents, labels, "quality", max_rows)
    table = known.mapInArrow(run, ", ".join(f"{name} double" for name in SIGNS) + ", label int").toArrow()
    rows = np.column_stack([table[name].to_numpy() for name in [*SIGNS, "label"]]).reshape(-1, len(SIGNS) + 1)
    rows = rows[np.lexsort(rows.T)]
    return boosting.fit(rows[:, :-1], rows[:, -1], np.array(list(SIGNS.values()))) if len(rows) else boosting.fit(np.zeros((1, len(SIGNS))), np.ones(1), np.zeros(len(SIGNS)), rounds=1)


def judge(documents: DataFrame, model: boosting.Trees) -> DataFrame:
    """Per document: its id, the counts, whether a fixed rule failed, the trees' score and the verdict.

    Null and empty texts have no words and fail the first rule.  Repeated rows are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = statistics.describe(batch.column("text"))
            score = model.score(shares(counts))
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
            columns = {"doc_id": batch.column("doc_id"), **{k: counts[k] for k in statistics.COUNTS}}
            columns |= {"base_failed": failed, "kept": ~failed & (score >= KEEP_AT), "score": score}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, " + ", ".join(f"{k} long" for k in statistics.COUNTS)
    return documents.select("doc_id", "text").mapInArrow(run, schema + ", base_failed boolean, kept boolean, score double")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether it is kept, the trees fitted on the labelled documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(documents, fit(documents, spark.read.parquet(f"{folder}/labels.parquet")))
