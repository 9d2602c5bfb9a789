"""Benchmark passages in documents, against laying every item over every place."""

import random
import re
from itertools import combinations

import pyarrow as pa

from pagetide.llm import decontamination as dc


def words(text):
    return re.findall(r"[^\W_]+|[^\x00-\x7f]+", text.lower())


def agrees(document, item):
    """Whether some stretch of at least 13 words agrees in 80 of 100 places, for any offset."""
    least = min(dc.MIN_WORDS, len(item))
    for offset in range(-len(item), len(document)):
        same = [offset + k < len(document) and offset + k >= 0 and document[offset + k] == w for k, w in enumerate(item)]
        for a, b in combinations(range(len(item) + 1), 2):
            if b - a >= least and 0 <= offset + a and offset + b <= len(document) and 5 * sum(same[a:b]) >= 4 * (b - a):
                return True
    return False


def test_seeds_hit_every_stretch_that_agrees_enough():
    # A longer stretch holds one of 13 to 25 words that agrees as well.
    for size in range(8, 2 * dc.MIN_WORDS):
        seeds = [{start + place for place in mask} for mask in dc.SEEDS for start in range(size - mask[-1])]
        for replaced in combinations(range(size), size // 5):
            assert any(seed.isdisjoint(replaced) for seed in seeds), (size, replaced)


def test_short_items_are_found_as_a_whole():
    items = ["Four words, no more", "one two three four five six", "yes", "漢字"]
    texts = ["He said: four words no more!", "four words and more", "one two three four five nine", "x one two three four five six y", "Yes.", "yes it is", "漢字", "words no more"]
    found = dc.overlaps(pa.array(texts), dc.index(pa.array(range(len(items))), pa.array(items)))
    assert sorted(found) == [(0, 0, 2, 4, 1.0), (3, 1, 1, 6, 1.0), (4, 2, 0, 1, 1.0), (6, 3, 0, 1, 1.0)]


def sample():
    draw = random.Random(3)
    vocabulary = [f"word{k}" for k in range(60)]
    items = [draw.choices(vocabulary, k=draw.choice([9, 14, 20, 30])) for _ in range(12)]
    documents = []
    for k in range(150):
        text = draw.choices(vocabulary, k=draw.choice([0, 5, 40]))
        if k % 3:
            part = list(draw.choice(items))
            for _ in range(draw.randrange(6)):
                part[draw.randrange(len(part))] = "changed"
            part = part[draw.choice([0, 0, 5]) :]
            at = draw.randrange(len(text) + 1)
            text[at:at] = part
        documents.append(text)
    return items, documents


def test_overlaps_equal_those_of_every_offset():
    items, documents = sample()
    index = dc.index(pa.array(range(len(items))), pa.array([" ".join(i) for i in items]))
    found = dc.overlaps(pa.array([", ".join(d).title() for d in documents]), index)
    got = {(row, item) for row, item, *_ in found}
    want = {(r, i) for r, d in enumerate(documents) for i, item in enumerate(items) if agrees(d, item)}
    assert len(want) > 25 and got == want


def test_leaking_documents_go_and_odd_rows_stay(spark):
    item = "the quick brown fox jumps over the lazy dog while nine old owls look on"
    docs = spark.createDataFrame(
        [(1, f"Before. {item.upper()}! After", 0), (2, item.replace("lazy", "sleepy"), 0), (3, None, 0), (4, "", 0), (5, "the quick brown fox jumps", 0), (None, item, 0), (3, None, 0)],
        "doc_id long, text string, item_id int",
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, ""), (9, "too short")], "item_id int, text string")
    rows = dc.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.first_word, r.n_words) for r in rows) == [(0, 7, 0, 15), (1, 7, 1, 15), (2, 7, 0, 15)]
    kept = dc.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 3, 4, 5]
    assert dc.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert dc.without_leaks(docs.limit(0), benchmark).count() == 0
