"""Near-duplicates against a comparison of all pairs."""

import itertools
import random
import re

import pytest
import xxhash

from pagetide.llm import components, near_duplicates, simhash


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(nodes, 2):
            if linked(a, b) and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([2, 40, 200, 400]))
        rows.append(" ".join(base))
        for _ in range(draw.randrange(5)):
            changed = list(base)
            changed[draw.randrange(len(base))] = draw.choice(words)
            rows.append("  ".join(changed).upper() if draw.random() < 0.3 else "\n".join(changed))
    return [*rows, rows[0], rows[0], None, "", " \t\n", "one", "One", "Ä ä\x0bẞ", "x " * 40000]


def test_fingerprint_is_the_majority_of_shingle_hashes(texts):
    for text in texts[:40] + texts[-8:-1]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_those_of_all_pairs(spark, texts):
    rows = list(enumerate(texts))
    marks = {i: simhash.fingerprint(t) for i, t in rows}
    want = plain_components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in rows], "doc_id long, text string, key string, p0 string")
    got = {r.doc_id: r.component_id for r in near_duplicates.groups(docs).collect()}
    assert got == want
    kept = near_duplicates.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_rows_and_missing_ids_keep_one_document_a_group(spark):
    rows = [(1, "same words in here"), (1, "same words in here"), (None, "same words in here"), (None, "quite another text"), (None, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.groups(docs).count() == 5
    assert sorted(near_duplicates.without_copies(docs).collect(), key=str) == sorted([(1, rows[0][1]), (None, rows[3][1])], key=str)
    assert near_duplicates.without_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    hub = [(200, k) for k in range(100, 200)]
    rows = spark.createDataFrame([*chain, *hub, (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components.components(rows).collect()}
    assert got == {**{k: 10 for k in range(10, 61)}, **{k: 100 for k in range(100, 201)}}


def test_groups_that_share_their_smallest_id_keep_a_row_each(spark):
    owls, ships = "nine old owls look on while the fox sleeps", "four ships left the harbour before the storm came"
    docs = spark.createDataFrame([(1, owls), (1, ships), (2, owls), (3, ships)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.without_copies(docs).collect())) == [(1, ships), (1, owls)]


def test_given_columns_with_the_names_of_results_are_replaced(spark):
    rows = [(1, "one two three four", "a", 9), (2, "one two three four", "b", 9), (3, "quite another text here", "c", 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Component_Id string, component int")
    found = near_duplicates.groups(documents).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 3)]
