"""Language identification: filters against plain sets, accuracy on texts not learned from, odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from pagetide.llm import language_id

# Syllables of four made-up languages; two share half of theirs.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ren", "su", "lo"],
    "bb": ["ka", "to", "mi", "öst", "gür", "pli"],
    "cc": ["шо", "да", "ми", "рек"],
    "dd": ["qu", "ess", "ont", "vra", "dji"],
}


def text(lang: str, words: int, seed: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(2, 4))) for _ in range(words)).capitalize() + "."


def plain_trigrams(given: str) -> list[int]:
    codes = [0, *(ord(c) if c.isalpha() else 0 for c in given.lower()), 0]
    return [a << 42 | b << 21 | c for a, b, c in zip(codes, codes[1:], codes[2:]) if b]


def test_trigrams_of_long_texts_come_whole():
    for given in ["", "a", "12 !", "Éa b", text("cc", 60_000, 1)]:
        assert [k for keys in language_id.trigrams(given) for k in keys.tolist()] == plain_trigrams(given)


def test_corrected_counts_are_near_the_true_ones():
    pick = np.random.default_rng(3)
    sets = {f"l{i}": pick.integers(1, 1 << 62, 5000).astype(np.uint64) for i in range(11)}
    filters = language_id.build(sets)
    for i, keys in enumerate(sets.values()):
        masks = np.bitwise_and.reduce([filters.table[r] for r in language_id._rows(keys, len(filters.table).bit_length() - 1)])
        contained = np.unpackbits(masks, axis=1, count=11, bitorder="little").mean(axis=0)
        assert contained[i] == 1  # a Bloom filter never misses a member
        others = np.delete(contained, i)
        assert np.all(np.abs(others - np.delete(filters.false_rates, i)) < 0.02)


def test_accuracy_on_texts_not_learned_from_and_odd_rows(spark):
    known = [(i, text(lang, 40, i), lang, 1) for i in range(60) for lang in SYLLABLES]
    known += [(900, None, "aa", 1), (901, "no language", None, 1), (None, "no id", "aa", 1)]
    filters = language_id.fit(spark.createDataFrame(known, "doc_id long, text string, lang string, extra int"))
    assert sorted(filters.languages) == sorted(SYLLABLES)

    new = [(i, text(lang, 1 + i % 30, i), lang, "x") for i in range(100, 200) for lang in SYLLABLES]
    odd = [(1, None, "aa", "x"), (2, "", "aa", "x"), (3, " 12 ... !", "aa", "x"), (4, "한국어", "aa", "x"), (None, "ka", None, "x")]
    documents = spark.createDataFrame([*new, *odd, odd[0]], "doc_id long, text string, lang string, Lang_Pred string")
    found = language_id.identify(documents, filters)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "lang_score"]
    rows = found.collect()
    assert len(rows) == len(new) + len(odd) + 1
    assert all(0 <= r.lang_score <= 1 for r in rows)
    right = [r.lang_pred == r.lang for r in rows if (r.doc_id or 0) >= 100]
    assert sum(right) / len(right) > 0.97
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {1: "und", 2: "und", 3: "und"}
    assert all(r.lang_pred in filters.languages for r in rows if r.doc_id in (4, None))


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    filters = language_id.fit(documents)
    assert [tuple(r) for r in language_id.identify(documents, filters).select("lang_pred", "lang_score").collect()] == [("und", 0.0)]


def test_learns_from_at_most_the_given_documents(spark):
    rows = [(i, f"word{'abcdefghij'[i % 10]}", "aa") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    first, again = (language_id.fit(documents, max_documents=4) for _ in range(2))
    assert np.array_equal(first.table, again.table)
    assert language_id.fit(documents).false_rates[0] > first.false_rates[0]


def test_held_out_share(spark):
    row = spark.range(3000).select(F.avg(language_id.held_out(F.col("id")).cast("int")).alias("share")).first()
    assert 0.3 < row.share < 0.37
