"""Fill-in-the-middle texts against a plain version on strings, and back again."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm import infilling

TEXTS = [
    "Plain words, and more words.\nA second line.", "", None, "a", "é", "naïve café 😀 漢字 end", "x <M> y", "<", "<P",
    "tail <S", "\x00\x01 odd   spaces", "ab" * 50_000 + " 😀é " * 20_000, "<<P<S<M", "ábc",
]


def plainly(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by slicing strings."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_strings_and_restores(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "other", i) for i in range(12 * len(TEXTS))]
    # A repeated row, and columns named like added ones.
    documents = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, Form string, extra int")
    done = infilling.rearrange(documents).withColumn("back", infilling.restored(F.col("infilling"), F.col("form")))
    assert done.columns == ["doc_id", "text", "extra", "n_units", "form", "prefix_chars", "middle_chars", "infilling", "back"]
    found = done.collect()
    assert len(found) == len(rows) + 1
    for row in found:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.infilling) == plainly(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_no_rows_and_no_id(spark):
    documents = spark.createDataFrame([(None, "some words")], "doc_id long, text string")
    assert infilling.rearrange(documents).count() == 1
    assert infilling.rearrange(documents.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(), st.integers(0, 100))
def test_index_converts_both_ways(text, cut):
    cut = min(cut, len(text))
    data = text.encode()
    index = infilling.SparseIndex(np.frombuffer(data, np.uint8))
    assert index.to_bytes(cut) == len(text[:cut].encode())
    assert index.to_chars(index.to_bytes(cut)) == cut


@pytest.mark.parametrize("text", ["héllo wörld 😀", "abc", "漢字"])
def test_cuts_between_characters(text):
    n, form, prefix, middle, out = infilling.rearrange_text(text.encode(), (3, 7, 0, 50), words=False)
    a, b = sorted((3 % (n + 1), 7 % (n + 1)))
    assert (n, form, prefix, middle) == (len(text), "psm", a, b - a)
    assert out.decode() == f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
