"""Document counts against a plain count; classifiers by held-out accuracy and constraints."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from pagetide.llm import boosting, quality_classifier, quality_rules, statistics


def plain(text):
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(word, line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_plain_ones(spark, data_root):
    draw = random.Random(9)
    texts = ["".join(draw.choices("ab \n\t#é漢 |", k=draw.randrange(80))) for _ in range(800)]
    texts += ["a b c d e f " * 30, None, "", "\n\n", "x" * 100000, "x\n" * 30]
    texts += [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("text").collect()]
    found = statistics.describe(pa.array(texts))
    got = np.column_stack([found[k] for k in statistics.COUNTS]).tolist()
    assert got == [plain(t) for t in texts]


def test_trees_keep_their_signs():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(3000, 3))
    y = (x[:, 0] - x[:, 1] + 0.5 * np.sin(4 * x[:, 2]) + 0.5 * draw.normal(size=3000) > 0).astype(float)
    trees = boosting.fit(x, y, np.array([1, -1, 0]))
    assert ((trees.score(x) > 0.5) == y).mean() > 0.8
    for feature, sign in ((0, 1), (1, -1)):
        moved = np.repeat(x[:50], 60, axis=0)
        moved[:, feature] = np.tile(np.linspace(-3, 3, 60), 50)
        steps = np.diff(trees.score(moved).reshape(50, 60), axis=1) * sign
        assert steps.min() > -1e-12


def _held_out(spark, folder, result, column):
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("crc32(cast(doc_id as string)) % 5 = 0")
    return [(r.quality, r[column]) for r in result.join(labels, "doc_id").select("quality", column).collect()]


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = quality_classifier.quality_scores(spark, folder)
    rows = _held_out(spark, folder, scored, "score")
    good, bad = ([s for q, s in rows if q == value] for value in (1, 0))
    ranked = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert ranked > 0.9 and np.mean([g >= 0.3 for g in good]) > 0.97
    rows = _held_out(spark, folder, quality_rules.quality_verdicts(spark, folder), "kept")
    assert np.mean([k for q, k in rows if q == 1]) > 0.95 and np.mean([not k for q, k in rows if q == 0]) > 0.8


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 2.0), (1, "some words", 3.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (1, 1), (1, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scored = quality_classifier.score(docs, quality_classifier.fit(docs, some))
        assert scored.columns == ["doc_id", "text", "score"] and all(0 <= r.score <= 1 for r in scored.collect())
        judged = quality_rules.judge(docs, quality_rules.fit(docs, some)).collect()
        assert len(judged) == 3 and not any(r.kept for r in judged)
    assert quality_rules.judge(docs.limit(0), quality_rules.fit(docs, labels)).count() == 0


def test_long_texts_are_fitted_on(spark):
    draw = random.Random(4)
    words = {1: ["river", "stone", "letter", "garden"], 0: ["zzq", "xxv", "kkj", "wwp"]}
    rows = [(i, " ".join(draw.choices(words[i % 2], k=15_000)), i % 2) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit(docs, docs.select("doc_id", "quality"))
    assert min(len(text) for _, text, _ in rows) > 50_000 and b"zzq" in model.bad and b"river" in model.good
    assert quality_classifier.fit(docs, docs.select("doc_id", "quality"), max_chars=10_000).good == b""
