"""Removed passages against a table of every window of every text."""

import random
from collections import Counter

from pagetide.llm import repeated_passages


def plain(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def texts():
    draw = random.Random(8)
    letters = "abcdefghij é漢\n"
    fresh = lambda n: "".join(draw.choices(letters, k=n))
    passages = [fresh(n) for n in (150, 170, 199, 230, 400, 900)]
    out = []
    for _ in range(120):
        parts = []
        for _ in range(draw.randrange(1, 6)):
            if draw.random() < 0.5:
                part = draw.choice(passages)
                a = draw.randrange(len(part) // 2)
                parts.append(part[a:] if draw.random() < 0.5 else part[: len(part) - a])
            else:
                parts.append(fresh(draw.choice([1, 30, 300])))
        out.append("".join(parts))
    return [*out, out[0], out[1], None, "", "short", "x" * 5000, "ab" * 150, "a" * 200, "a" * 201, passages[0] * 3]


def test_every_byte_of_a_repeated_window_goes(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "c", 1) for i, t in rows], "doc_id long, text string, row string, runs int").repartition(7)
    got = {r.doc_id: tuple(r)[1:] for r in repeated_passages.remove_repeats(docs).collect()}
    want = dict(enumerate(plain([t for _, t in rows], 200)))
    assert {i: (*v[:3], bytes(v[3])) for i, v in got.items()} == want


def test_repeated_rows_and_an_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "only here " * 10)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed, r.n_spans) for r in repeated_passages.remove_repeats(docs).collect()) == [(100, 0, 0), (500, 500, 1), (500, 500, 1)]
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_many_equal_rows_share_their_runs(spark):
    text = "a passage that many rows repeat, " * 12
    rows = spark.range(3000).selectExpr("7L AS doc_id", f"'{text}' AS text")
    done = repeated_passages.remove_repeats(rows)
    assert [tuple(r) for r in done.select("n_removed", "n_spans").distinct().collect()] == [(len(text), 1)] and done.count() == 3000
