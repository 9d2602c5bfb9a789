"""Conversations read back exactly; branches of reply trees against a plain walk. All turns are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pagetide.llm import chat_format


def test_control_strings_in_texts_come_back():
    draw = random.Random(3)
    parts = ["[INST]", "[/INST]", "</s>", "<s>", "\\", "[", "<", "[ROLE=", "]", " ", "\n", "ok", "[\\INST]", "é"]
    for _ in range(5000):
        turns = [(draw.choice(["user", "assistant", "system", "tool]%"]), "".join(draw.choices(parts, k=draw.randrange(8)))) for _ in range(draw.randrange(5))]
        text, learned = chat_format.render(turns)
        assert chat_format.parse(text) == turns
        assert [chat_format.unescape(text[a:b]) for a, b in learned] == [t for r, t in turns if r == "assistant"]


def test_linear_conversations(spark):
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a"), (2, 0, "user", None), (None, 3, "assistant", "x"), (1, 2, "assistant", "c"), (1, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.conversations(chat_format.from_turns(turns))).collect()}
    assert got[1].turns_sha256 == sha("user\na\nassistant\nb </s>\nassistant\nc\nassistant\nc\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (4, 8, sha("b </s>cc"))
    assert (got[2].n_turns, got[2].loss_chars, got[None].loss_sha256) == (1, 0, sha("x"))
    assert chat_format.conversations(chat_format.from_turns(turns.limit(0))).count() == 0


def test_a_conversation_may_be_of_any_length(spark):
    n = 140_000
    turns = spark.range(n).select(F.lit(None).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    (row,) = chat_format.read_back(chat_format.conversations(chat_format.from_turns(turns))).collect()
    assert row.n_turns == n
    assert row.turns_sha256 == hashlib.sha256("".join(f"user\n{k}\n" for k in range(n)).encode()).hexdigest()


def test_cycles_are_refused(spark):
    rows = [("a", "c"), ("b", "a"), ("c", "b"), ("d", "a"), ("e", "d"), ("f", None), ("g", "f"), ("h", "g")]
    with pytest.raises(ValueError, match="cycle"):
        chat_format.paths(spark.createDataFrame(rows, "message_id string, parent_id string"))


def test_best_branches_of_trees(spark):
    draw = random.Random(5)
    rows = []
    for tree in range(12):
        for k in range(draw.randrange(1, 30)):
            parent = f"{tree}-{draw.randrange(k)}" if k else None
            rows.append((tree, f"{tree}-{k}", parent, draw.choice(["user", "assistant"]), f"text {k}", draw.choice([None, 1.0, 2.0, 5.0])))
    messages = spark.createDataFrame(rows, "tree_id long, message_id string, parent_id string, role string, text string, score double")
    by_id = {r[1]: r for r in rows}
    want = {}
    for leaf in set(by_id) - {r[2] for r in rows}:
        path = [leaf]
        while by_id[path[-1]][2]:
            path.append(by_id[path[-1]][2])
        score = sum(by_id[m][5] or 0 for m in path) / len(path)
        want.setdefault(by_id[leaf][0], []).append((-round(score, 9), leaf, chat_format.render([by_id[m][3:5] for m in reversed(path)])[0]))
    got = {}
    for r in chat_format.conversations(messages, branches=2).collect():
        got.setdefault(r.tree_id, []).append((-round(r.score, 9), r.leaf_id, r.conversation))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v)[:2] for k, v in want.items()}
