"""Ranked search against scoring every document, with ties, repeated rows and several segments."""

import math
import random
import re
from collections import Counter

import pytest

from pagetide.llm import ranked_search

SCHEMA = "doc_id long, text string, Score string"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def score_all(documents, queries, top):
    held = [(doc_id, Counter(words(text))) for doc_id, text, _ in documents]
    n = sum(1 for _, c in held if c)
    total = sum(c.total() for _, c in held)
    out = []
    for item, text in queries:
        scored = []
        for doc_id, counts in held:
            score = 0
            for term in set(words(text)) & counts.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in held) + 1)))
                m = 10 + 90 * counts.total() * n // total
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, row[-1], -row[0]) for rank, row in enumerate(sorted(scored, key=lambda r: r[:3])[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment, first_read, top", [(2_000_000, 256, 10), (300, 1, 3), (2000, 2, 40)])
def test_equals_scoring_all(spark, segment, first_read, top):
    pick = random.Random(5)
    terms = [f"Word{i}" for i in range(30)] + ["Größe", "漢字", "x1"]
    weights = [1 / (i + 1) for i in range(len(terms))]
    documents = [(i, " ".join(pick.choices(terms, weights, k=pick.randint(1, 30))), "s") for i in range(300)]
    documents += [(500 + i, "Word1 word2, WORD3", "copy") for i in range(60)]  # a large group of ties
    documents += [documents[0], (None, "word1 word2 word3", "s"), (901, None, "s"), (902, "", "s"), (903, "--- !", "s")]
    queries = [(i, " ".join(pick.choices(terms, k=pick.randint(1, 12)))) for i in range(12)]
    queries += [(20, None), (21, "unheard of"), (22, "word1 word2 word3"), (22, "Word5"), (None, "word7")]
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    found = ranked_search.search(spark.createDataFrame(documents, SCHEMA).repartition(4), asked, top, segment, first_read)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == score_all(documents, queries, top)


def test_queries_in_blocks_give_the_same(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"a{i % 7} b{i % 5} c", "s") for i in range(40)], SCHEMA)
    queries = spark.createDataFrame([(i, f"a{i} b{i} c") for i in range(5)], "item_id long, text string")
    at_once = sorted(ranked_search.search(documents, queries).collect())
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 4)
    assert sorted(ranked_search.search(documents, queries).collect()) == at_once


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b", "s")], SCHEMA)
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(documents.limit(0), queries).count() == 0
    assert ranked_search.search(documents, queries.limit(0)).count() == 0


def test_long_texts_are_read_whole(monkeypatch):
    monkeypatch.setattr(ranked_search, "_PIECE", 7)
    text = "Some words, of ANY length-and é 漢字1 " * 5
    assert [w.decode() for piece in ranked_search.terms(text) for w in piece] == words(text)
