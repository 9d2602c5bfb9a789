"""Token files against the tokenizer applied to each whole text."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from pagetide import workspace
from pagetide.llm import staging, token_files


def texts():
    draw = random.Random(2)
    letters = "aabeeethinosr    \n\t\x1c  .,12éß漢👍'sll#"
    made = ["".join(draw.choices(letters, k=draw.randrange(1, 80))) for _ in range(400)]
    return [*made, None, "", " ", "  two  spaces \n here ", "it's <|endoftext|> here", "x" * 5000, "long text " * 5000]


def test_ids_by_word_equal_those_of_the_whole_text():
    model = token_files.read_model()
    plain = Tokenizer.from_str(model)
    encoder = token_files.WordEncoder(model)
    for text, ids in zip(texts(), encoder(texts())):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_a_text_may_begin_like_another_after_a_space():
    model = token_files.read_model()
    plain, encoder = Tokenizer.from_str(model), token_files.WordEncoder(model)
    for some in ([" x y", "x y", "y  x"], ["new words", "x"], [" new", "new", "more words"]):
        for text, ids in zip(some, encoder(some)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_files_read_back_in_order(spark, tmp_path):
    rows = [(k, t) for k, t in enumerate(texts())] + [(3, "again"), (3, "again"), (None, "no id")]
    random.Random(4).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, token_files.token_ids(spark, str(tmp_path)).collect()), key=lambda r: r[1])
    plain = Tokenizer.from_str(token_files.read_model())
    ids = lambda t: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
    want = {}
    for doc_id, text in rows:
        want.setdefault(doc_id, []).append((len(ids(text)), zlib.crc32(ids(text))))
    start = 0
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    for doc_id, at, n, crc in got:
        assert at == start and (n, crc) in want[doc_id]
        want[doc_id].remove((n, crc))
        start += n
    assert not any(want.values())


def test_single_documents_and_an_empty_table(spark):
    docs = spark.createDataFrame([(k, f"text number {k}") for k in range(50)], "doc_id long, text string")
    model, folder = token_files.read_model(), workspace.new_folder(spark, "tokens")
    index = token_files.write(docs, folder, model, token_files.train_dictionary(docs, model))
    row = index.where("doc_id = 31").first()
    ids = token_files.TokenFile(folder, row.file)[row.place]
    assert ids[-1] == 0 and Tokenizer.from_str(model).decode(ids[:-1].tolist()) == "text number 31"
    assert token_files.write(docs.limit(0), workspace.new_folder(spark, "tokens"), model, b"").count() == 0


def test_words_are_kept_or_encoded_again_when_the_table_is_full(monkeypatch):
    monkeypatch.setattr(token_files.WordTable, "MAX_WORDS", 40)
    model = token_files.read_model()
    plain, encoder = Tokenizer.from_str(model), token_files.WordEncoder(model)
    for k in range(6):
        some = [f"common words and {' '.join(str(n) for n in range(30 * k, 30 * k + 25))}", f"common {k}"]
        for text, ids in zip(some, encoder(some)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_folders_without_a_scheme_lie_in_the_default_file_system(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "viewfs://shared/")
    settings.set("fs.viewfs.mounttable.shared.link./data", "file:///tmp")
    try:
        assert staging.qualified(spark, "/data/tokens") == "viewfs://shared/data/tokens"
        assert staging.qualified(spark, "file:/tmp/tokens") == "file:/tmp/tokens"
    finally:
        settings.set("fs.defaultFS", before)
