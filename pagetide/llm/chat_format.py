"""Turn reply trees into training conversations.

A tree's messages name the message they reply to.  Every root-to-leaf path is
a possible conversation; the best-scored ones are kept and written in one
template, with a mask that says which characters are learned.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide import workspace

#: What opens and closes a turn, by role; the template's control strings.
MARKS = {
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s> ", " </s>"),
    "system": ("[SYS] ", " [/SYS]"),
}
_ROLE_MARKS = ("[ROLE={}] ", " [/ROLE]")

# A control string inside a text gets a backslash after its first character.
# One that has backslashes there already gets one more, so removing one restores any text.
_CONTROL = r"(/?INST\]|/?SYS\]|/?ROLE[=\]]|/?s>)"
_ESCAPE = re.compile(r"([\[<])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([\[<])\\(\\*)" + _CONTROL)
_TURN = re.compile(
    r"\[INST\] (.*?) \[/INST\]|<s> (.*?) </s>|\[SYS\] (.*?) \[/SYS\]|\[ROLE=([^\]]*)\] (.*?) \[/ROLE\]", re.DOTALL
)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One conversation from (role, text) turns, and the character ranges of the assistant's texts in it."""
    out, at, learned = [], 0, []
    for role, text in turns:
        body = escape(text or "")
        named = (role or "").replace("%", "%25").replace("]", "%5D")
        before, after = MARKS.get(role, (_ROLE_MARKS[0].format(named), _ROLE_MARKS[1]))
        if role == "assistant":
            learned.append((at + len(before), at + len(before) + len(body)))
        out += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(out), learned


def parse(conversation: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation, as they went in; a null role comes back empty."""
    turns = []
    for m in _TURN.finditer(conversation):
        role = {1: "user", 2: "assistant", 3: "system"}.get(m.lastindex)
        if role is None:
            role = m[4].replace("%5D", "]").replace("%25", "%")
        turns.append((role, unescape(m[m.lastindex])))
    return turns


def paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of the reply trees, one row per message on it: (leaf_id, message_id, above).

    ``above`` counts the replies from the message down to the leaf.  Each
    self-join doubles the reach of the known ancestors, so a tree of depth d
    takes log2(d) rounds.  A message whose parent is missing is a root.  Parents that
    form a cycle raise a ValueError.
    """
    links = messages.select("message_id", F.col("parent_id").alias("ancestor"))
    ids = messages.select(F.col("message_id").alias("ancestor"))
    jumps = links.join(ids, "ancestor", "left_semi").select("message_id", "ancestor").checkpoint()
    leaves = messages.select("message_id").join(jumps.select(F.col("ancestor").alias("message_id")), "message_id", "left_anti")
    known = leaves.select(F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    reach, before = 1, None
    while left := jumps.count():
        # Each round drops the messages that have fewer ancestors than it reaches; only on a cycle does none drop out.
        if left == before:
            raise ValueError(f"the parents of {left} messages lead into a cycle")
        before = left
        further = known.join(jumps, "message_id").select("leaf_id", F.col("ancestor").alias("message_id"), (F.col("above") + reach).alias("above"))
        known = known.unionByName(further).checkpoint()
        second = jumps.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("top"))
        jumps = jumps.join(second, "ancestor").select("message_id", F.col("top").alias("ancestor")).checkpoint()
        reach *= 2
    return known


def conversations(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The best ``branches`` paths of each tree (None: all) as conversations.

    ``messages`` has tree_id, message_id (unique, not null), parent_id, role,
    text and score.  A path scores the mean of its messages, a null score as 0;
    ties go to the smaller leaf id.  Returns tree_id, leaf_id, score,
    conversation and learned (start and end of the assistant's texts).
    """
    workspace.root(messages.sparkSession)
    on_path = paths(messages).join(messages.select("message_id", "tree_id", "score"), "message_id")
    ranked = on_path.groupBy("leaf_id").agg(F.first("tree_id").alias("tree_id"), F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    if branches is not None:
        best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).drop("rank")
    turns = (
        on_path.select("leaf_id", "message_id", "above")
        .join(messages.select("message_id", "role", "text"), "message_id")
        .join(ranked, "leaf_id")
        .groupBy("leaf_id", "tree_id", "score")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text"))).alias("turns"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in ("tree_id", "leaf_id", "score")},
                "conversation": pa.array([text for text, _ in done], pa.string()),
                "learned": pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            })

    kinds = dict(turns.dtypes)
    return turns.mapInArrow(
        write,
        f"tree_id {kinds['tree_id']}, leaf_id {kinds['leaf_id']}, score double, conversation string, "
        "learned array<struct<start: bigint, end: bigint>>",
    )


def from_turns(turns: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as reply trees: each row replies to the one before it.

    Rows go by turn, equal turns by role and text; repeated rows all stay.  Rows without a conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", F.desc("role"), "text")
    key = lambda place: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), place.cast("string"))
    placed = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    return placed.select(
        F.col("conv_id").alias("tree_id"),
        key(F.col("place")).alias("message_id"),
        F.when(F.col("place") > 1, key(F.col("place") - 1)).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the written conversations hold: their turns, and all text under the mask."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = batch.column("conversation").to_pylist(), batch.column("learned").to_pylist()
            turns = [parse(t) for t in texts]
            learned = ["".join(unescape(t[s["start"] : s["end"]]) for s in mask) for t, mask in zip(texts, masks)]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("tree_id"),
                "n_turns": pa.array(map(len, turns), pa.int64()),
                "turns_sha256": pa.array([sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns], pa.string()),
                "loss_chars": pa.array(map(len, learned), pa.int64()),
                "loss_sha256": pa.array(map(sha, learned), pa.string()),
                "formatted_chars": pa.array(map(len, texts), pa.int64()),
            })

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
