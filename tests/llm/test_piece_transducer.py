"""Piece ids against the sentencepiece library's own, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from pagetide.llm import piece_transducer


@pytest.fixture(scope="module")
def model():
    return piece_transducer.read_model()


def texts():
    draw = random.Random(1)
    letters = "aaabbeeethinosr  \n\t.,12éß漢👍\x00İ#="
    made = ["".join(draw.choices(letters, k=draw.randrange(1, 60))) for _ in range(3000)]
    runs = [c * k for c in " =a\n" for k in range(40)] + [" " * k + "x" + " " * (40 - k) for k in range(40)]
    return [*made, *runs, "the" * 200, "<s> </s> <unk> <0x0A>", "The quick brown fox, it said, wasn't lazy."]


def test_ids_equal_the_librarys_and_decode_to_the_text(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    transducer = piece_transducer.Transducer(model)
    for text, ids in zip(texts(), transducer.encode(texts())):
        assert ids.tolist() == library.encode(text)
        assert transducer.decode(ids) == text


def test_documents_of_a_folder(spark, data_root, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    folder = os.path.join(data_root, "sf0.001")
    given = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = piece_transducer.piece_ids(spark, folder).collect()
    assert {r.doc_id: r.decoded for r in rows} == given
    assert all(r.ids == library.encode(given[r.doc_id]) and r.n_tokens == len(r.ids) for r in rows)


def test_nulls_and_clashing_columns(spark, model):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "y"), (1, "a b", "z")], "doc_id long, text string, ids string")
    encoded = piece_transducer.encode(docs, model)
    assert encoded.columns == ["doc_id", "text", "ids"]
    assert [r.decoded for r in piece_transducer.decode(encoded, model).collect()] == ["", "", "a b"]
    assert piece_transducer.encode(docs.limit(0), model).count() == 0
